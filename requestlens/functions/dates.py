"""Date parsing and calendar parts, independent of the session time zone.

Export dates are wall-clock text with no zone. They are parsed to epoch
seconds as if the wall clock were UTC, and calendar parts are derived from
those seconds with pure arithmetic and DATE functions, which never consult
the session zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlens.config import DATE_FORMATS, MONTH_LABELS

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Zone-free epoch seconds of a date text, or null when no layout matches.

    Each layout must match the whole text; the first valid reading wins. A
    literal UTC offset is appended to text and pattern so the parse yields
    the wall-clock reading as a UTC instant whatever the session zone is.
    """
    text = _col(text)
    anchored = F.concat(text, F.lit(" Z"))
    attempts = [F.try_to_timestamp(anchored, F.lit(f + " X")) for f in formats]
    return F.unix_seconds(F.coalesce(*attempts))


def civil_date(seconds: Column | str) -> Column:
    """The calendar DATE of zone-free epoch seconds."""
    seconds = _col(seconds)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def hour_of_day(seconds: Column | str) -> Column:
    """Hour 0 to 23 of zone-free epoch seconds."""
    seconds = _col(seconds)
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def month_of(seconds: Column | str) -> Column:
    return F.month(civil_date(seconds)).cast("int")


def day_of_month(seconds: Column | str) -> Column:
    return F.dayofmonth(civil_date(seconds)).cast("int")


def year_of(seconds: Column | str) -> Column:
    return F.year(civil_date(seconds)).cast("int")


def wall_clock(seconds: Column | str) -> Column:
    """Zone-free epoch seconds as a TIMESTAMP_NTZ wall-clock value."""
    seconds = _col(seconds)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=seconds.cast("decimal(20,6)")
    )


def hour_start(seconds: Column | str) -> Column:
    """Start of the hour of zone-free epoch seconds, as TIMESTAMP_NTZ."""
    seconds = _col(seconds)
    return wall_clock(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def time_of_day_text(text: Column | str) -> Column:
    """Characters 12 to 22 of a date text, such as '09:00:00 AM'; no parsing."""
    return F.substring(_col(text), 12, 11)


def month_label(month: Column | str) -> Column:
    """Three-letter label of a month number 1 to 12; null otherwise."""
    month = _col(month)
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.when(month.between(1, 12), F.element_at(labels, month.cast("int")))


def ntz_to_timestamp(ntz: Column | str) -> Column:
    """Reinterpret a TIMESTAMP_NTZ as the UTC instant of its wall clock."""
    ntz = _col(ntz)
    secs = F.unix_seconds(F.to_utc_timestamp(ntz.cast("timestamp"), F.current_timezone()))
    return F.timestamp_seconds(secs)
