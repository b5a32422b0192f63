"""Default dates and source tags for plans. No plan depends on the system clock."""

from datetime import date

SOURCE_TAG = "PROVIDER_A"
TRACKER_TAG = "TRACKER"

# A typical mid-month run and its as-of date. The active fleet is evaluated at the end of the as-of date.
RUN_DATE = date(2024, 1, 21)
AS_OF = date(2024, 1, 20)
# The run that closes that month, and the month's last day.
CLOSING_RUN_DATE = date(2024, 2, 1)
MONTH_END = date(2024, 1, 31)

REGISTRY_START = date(2021, 1, 1)
HISTORY_START = date(2023, 10, 1)
READINGS_START = date(2023, 12, 29)
# The last day in the history before those runs, and the run that loaded it.
HISTORY_END = date(2024, 1, 9)
HISTORY_RUN_DATE = date(2024, 1, 10)

# Models are trained on days before HOLDOUT_START; forecasts begin on FORECAST_START.
HOLDOUT_START = date(2024, 1, 1)
FORECAST_START = date(2024, 1, 3)
# Readings are calibrated against the history before this date.
CALIBRATION_END = date(2024, 1, 8)
