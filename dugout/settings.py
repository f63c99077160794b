"""Default dates for the season. Jobs take their dates as arguments and never read the system clock."""

from datetime import date

# The date to generate predictions for. All other dates are treated as historical data.
RUN_DATE = date(2018, 6, 15)

# Models are trained on games before this date and evaluated on games on or after it.
HOLDOUT_START = date(2018, 6, 8)

# The date of the latest download run, used as the reference for data freshness.
LANDING_DATE = date(2018, 6, 19)
