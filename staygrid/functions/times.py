"""Time arithmetic for timestamps and minute offsets from admission.

Timestamps are timezone-naive and only ever subtracted, so the session time zone has no effect.
Arguments of type str are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

SECONDS_PER_DAY = 86_400

_DATE_PREFIX_PATTERN = r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def time_bin(timestamp: str, start: str, bin_hours: int) -> Column:
    """Return the bin of a timestamp at or after `start`. Bins align to `start`, not clock hours."""
    return expr(f"int(({timestamp} - {start}) DIV INTERVAL {bin_hours} HOURS)")


def offset_bin(minutes: str, bin_hours: int) -> Column:
    """Return the bin of a minute offset, rounded down so that minute -1 falls in bin -1."""
    return expr(f"int(floor(({minutes}) / {60 * bin_hours}))")


def days_between(start: str, end: str) -> Column:
    """Return fractional days from `start` to `end`, negative if `end` is earlier."""
    return expr(
        f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND) / 1e6 / {SECONDS_PER_DAY}"
    )


def epoch_day(timestamp: str) -> Column:
    """Return the timestamp's date as days since the Unix epoch."""
    return expr(f"unix_date(date({timestamp}))")


def epoch_hour_sql(timestamp: str) -> str:
    """Return SQL for the number of whole hours since the Unix epoch."""
    return f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 HOUR)"


def in_period_flag(timestamp: str, start: str, end: str) -> Column:
    """Return 1 if the timestamp is within [start, end], or 0 if it is not or any input is null."""
    return expr(f"if({timestamp} >= {start} AND {timestamp} <= {end}, 1, 0)")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time, returning null for other values such as 'today'."""
    return when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("timestamp_ntz"))
