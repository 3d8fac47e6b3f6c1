"""UTC date and time helpers, computed from epoch offsets to be independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def today() -> dt.date:
    """Return the current UTC date, the default run date for all jobs."""
    return dt.datetime.now(dt.UTC).date()


def time_bucket(instant: str, width_seconds: int, shift_seconds: int = 0) -> Column:
    """Return the index of the fixed-width bucket containing `instant`, counted from the epoch plus `shift_seconds`."""
    return F.expr(_time_bucket_sql(instant, width_seconds, shift_seconds))


def event_day(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_time_bucket_sql(instant, SECONDS_PER_DAY)}))"
    )


def hour_of_day(instant: str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.expr(f"int(pmod({_time_bucket_sql(instant, SECONDS_PER_HOUR)}, 24))")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def enclosing_periods(day: str) -> Column:
    """Expand a date into two (`period`, `period_start`) rows, one for its week and one for its month."""
    return F.expr(
        f"stack(2, 'week', trunc({day}, 'week'), 'month', trunc({day}, 'month')) AS (period, period_start)"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def account_age_days(
    created_at: Column | str, run_date: dt.date | None = None
) -> Column:
    """Return the number of days from sign-up to the run date; negative if sign-up is after the run date."""
    return F.datediff(F.lit(run_date or today()), created_at)


def _time_bucket_sql(instant: str, width_seconds: int, shift_seconds: int = 0) -> str:
    micros = f"unix_micros({instant}) - {shift_seconds * MICROS_PER_SECOND}"
    width = width_seconds * MICROS_PER_SECOND
    return f"({micros} - pmod({micros}, {width})) DIV {width}"
