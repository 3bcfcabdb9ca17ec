"""Customer analysis: value segments, cohorts, reach, churn and recommendations.

Only orders with a status other than cancelled are included.
"""
