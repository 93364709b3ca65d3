"""Date parsing, calendar parts and period labels.

All times are naive (``timestamp_ntz``), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts: yyyy-MM-dd, optionally followed by a space or 'T' and
# HH:mm:ss, every field zero-padded.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Log times: yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 6 digits.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c) -> Column:
    """Strictly parse a date or date-time text; anything else is null.

    The shape is checked by pattern first, then the cast rejects impossible
    calendar values such as 2023-02-29 or 24:00:00.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN),
                  F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def parse_log_time(c) -> Column:
    """Parse an ISO log time with an optional fraction; else null."""
    c = _col(c)
    return F.when(c.rlike(LOG_TIME_PATTERN),
                  F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def clock(as_of: str) -> Column:
    """The run's clock as a naive timestamp literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def days_before(as_of: str, days: int) -> Column:
    """The clock minus a whole number of 24-hour days."""
    return clock(as_of) - F.make_dt_interval(F.lit(days))


def to_date(c) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def iso_date(c) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_label(c) -> Column:
    """Calendar month as yyyy-MM text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def week_start(c) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def week_label(c) -> Column:
    """Monday-to-Sunday week as 'yyyy-MM-dd/yyyy-MM-dd'."""
    monday = week_start(c)
    return F.concat_ws("/", iso_date(monday), iso_date(F.date_add(monday, 6)))


def calendar_parts(c) -> dict[str, Column]:
    """Day, month, calendar year, English weekday, ISO week and quarter."""
    d = _col(c)
    return {
        "jour": F.dayofmonth(d),
        "mois": F.month(d),
        "annee": F.year(d),
        "jour_semaine": F.date_format(d, "EEEE"),
        "semaine": F.weekofyear(d),
        "trimestre": F.quarter(d),
    }


def elapsed_seconds(start, end) -> Column:
    """Seconds from start to end, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)
