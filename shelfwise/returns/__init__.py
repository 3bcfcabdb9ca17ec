"""Returns analytics: supplier return rates, return lag and order return prediction."""
