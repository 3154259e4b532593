"""Default dates for jobs. No job reads the system clock, so reruns are deterministic."""

from datetime import date

# Exclusive cutoff date for reports.
REPORTING_DATE = date(2026, 1, 1)
# The month that the monthly report covers.
REPORTING_MONTH = date(2025, 12, 1)
# Loads before this date have been published; loads on or after it form the new batch.
LAST_CLOSE = date(2025, 10, 1)
# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
TRAINING_END = date(2025, 7, 1)
