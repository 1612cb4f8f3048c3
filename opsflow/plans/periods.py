"""Default dates for the named queries. No job reads the system clock."""

from datetime import date

ARCHIVE_START = date(2025, 3, 17)
ARCHIVE_END = date(2025, 4, 27)
FORECAST_START = date(2025, 4, 21)

PLANNING_START = date(2025, 4, 28)
PLANNING_END = date(2025, 5, 4)
ACKS_COMPLETE_BY = date(2025, 5, 5)
LOG_FILES_END = date(2025, 5, 9)
