"""UTC date and time helpers, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros

# Default load timestamp for documents and as-of time for audits.
# It is fixed to keep reruns idempotent: using the current time would change stored values.
DEFAULT_RUN_TIME = datetime(2024, 5, 1, tzinfo=UTC)

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_micros(timestamp).cast("decimal(19,0)") / _MICROS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
