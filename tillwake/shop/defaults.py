"""Default dates and timestamps for job parameters.

No job reads the wall clock, so runs are reproducible. These defaults match the shop's data from
November 2023 to March 2024; scheduled runs pass their own values. All times are UTC.
"""

from datetime import date, datetime

# Start date and load cutoff of the stored tables.
FIRST_DAY = date(2023, 11, 20)
TABLES_LOADED_AT = datetime(2024, 2, 1, 12)

# End timestamp of the change log.
LOG_ENDS_AT = datetime(2024, 3, 1, 12)

# Cutoff between the first and second run of two-run jobs.
INGEST_PAUSED_AT = datetime(2024, 2, 20)

# Earliest point in time that can still be queried after old versions are expired.
RETENTION_HORIZON = datetime(2024, 1, 2, 12)

# Timestamp and log sequence number (LSN) at which the source orders table was exported.
EXPORTED_AT = datetime(2024, 2, 2)
EXPORT_LSN = 717_120_000_000

# Models are trained on data from before these dates.
PAYMENT_TRAINING_CUTOFF = datetime(2024, 1, 15)
FORECAST_START_DATE = date(2024, 1, 22)
