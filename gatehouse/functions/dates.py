"""Date and instant helpers that do not depend on the session time zone.

Every instant is handled through epoch microseconds, so results are the same
whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# A business date is accepted only when written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Deadlines are stated in Japan Standard Time, a fixed UTC+09:00 offset.
DEADLINE_UTC_OFFSET_HOURS = 9
DEFAULT_SLA_HOUR = 9
DEFAULT_SLA_MINUTE = 0


def iso_date(text: Column | str) -> Column:
    """The date a string names when it is exactly ten characters YYYY-MM-DD
    naming a real calendar date; null for anything else (unpadded, padded with
    blanks, other separators, impossible days such as 2026-09-31)."""
    text = F.col(text) if isinstance(text, str) else text
    well_formed = (F.length(text) == 10) & text.rlike(ISO_DATE_PATTERN)
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(date: Column | str) -> Column:
    """00:00 UTC at the start of a date, as an instant."""
    date = F.col(date) if isinstance(date, str) else date
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def deadline_at(
    batch_date: Column | str,
    hour: Column | str | None = None,
    minute: Column | str | None = None,
    utc_offset_hours: int = DEADLINE_UTC_OFFSET_HOURS,
) -> Column:
    """The day after `batch_date` at `hour`:`minute` in a fixed UTC offset.

    A null hour means 9 and a null minute 0. With the default +09:00 offset,
    08:00 falls at 23:00 UTC on the business date itself and 09:00 at 00:00 UTC
    the next day.
    """
    batch_date = F.col(batch_date) if isinstance(batch_date, str) else batch_date
    h = F.coalesce(_col_or_null(hour), F.lit(DEFAULT_SLA_HOUR))
    m = F.coalesce(_col_or_null(minute), F.lit(DEFAULT_SLA_MINUTE))
    seconds = (
        (F.unix_date(batch_date).cast("long") + 1) * SECONDS_PER_DAY
        + h.cast("long") * 3600
        + m.cast("long") * 60
        - utc_offset_hours * 3600
    )
    return F.timestamp_seconds(seconds)


def _col_or_null(c: Column | str | None) -> Column:
    if c is None:
        return F.lit(None).cast("int")
    return F.col(c) if isinstance(c, str) else c


def instant(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise an instant given as an aware or naive datetime (naive means
    UTC) or as ISO text to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_column(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    moment = instant(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
