"""Calendar periods and timestamp arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. None of these functions use the session time zone,
so results are the same wherever a job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS


def start_of_week(date_col: Column | str) -> Column:
    """Return the first day of the Monday-to-Sunday week containing ``date_col``."""
    return F.trunc(date_col, "week")


def end_of_week(date_col: Column | str) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``date_col``."""
    return F.date_add(start_of_week(date_col), 6)


def format_date_range(start_date: Column, end_date: Column) -> Column:
    """Format a date range as ``yyyy-MM-dd_yyyy-MM-dd``."""
    return F.concat_ws("_", start_date.cast("string"), end_date.cast("string"))


def format_month(date_col: Column | str) -> Column:
    """Format ``date_col`` as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def interval_seconds(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def day_start_ms(date_col: str) -> Column:
    """Return the start of the day in ``date_col`` as epoch milliseconds."""
    return F.unix_date(date_col).cast("bigint") * DAY_MS


def epoch_micros(timestamp_col: str) -> Column:
    """Convert ``timestamp_col`` to epoch microseconds."""
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND"
    )


def tumbling_window_start(timestamp_col: str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp_col``."""
    offset_micros = F.pmod(
        epoch_micros(timestamp_col), F.lit(window_seconds * 1_000_000)
    )
    return F.col(timestamp_col) - F.expr("INTERVAL 1 MICROSECOND") * offset_micros


def tumbling_window_end(timestamp_col: str, window_seconds: int) -> Column:
    """Return the exclusive end of the tumbling window containing ``timestamp_col``."""
    return tumbling_window_start(timestamp_col, window_seconds) + interval_seconds(
        window_seconds
    )
