"""Default reporting period for the named queries."""

from datetime import date, datetime

AS_OF = datetime(2023, 12, 31, 12)
MONTH_END_CLOSE = datetime(2024, 1, 31, 12)
MID_YEAR = datetime(2023, 6, 30, 12)

HISTORY_START = date(2022, 1, 1)
YEAR_START = date(2023, 1, 1)
LAST_QUARTER_START = date(2023, 10, 1)
FORECAST_START = date(2023, 11, 1)
YEAR_END = date(2023, 12, 31)

FEATURED_CATEGORY = "Electronics"
