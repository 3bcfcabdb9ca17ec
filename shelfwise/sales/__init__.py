"""Sales reports: daily and monthly trends, profitability, price elasticity and forecasts.

Ledger-based revenue is units times the current list price, with returns reported separately
rather than subtracted. ``realized_margin`` and ``price_elasticity`` use the actual prices paid.
"""
