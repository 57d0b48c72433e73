"""Time arithmetic on zone-less timestamps, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

MICROS_PER_HOUR = 3_600_000_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole microseconds, read on the wall clock.

    Subtracting zone-less timestamps gives a day-time interval that ignores
    the session zone (``timestamp_diff`` would shift across a daylight-saving
    change), which is then read as a number of seconds.
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in signed fractional hours, exact to the microsecond."""
    return micros_between(start, end) / F.lit(MICROS_PER_HOUR)


def round_to_second(ts: str | Column) -> Column:
    """The nearest whole second of a zone-less timestamp. Cutting its text, unlike
    ``date_trunc``, never passes through the session zone."""
    return F.to_timestamp_ntz(F.substring((_c(ts) + F.expr("INTERVAL '0.5' SECOND")).cast("string"), 1, 19))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """Monday of the timestamp's week, as a date."""
    return F.to_date(F.date_trunc("week", _c(ts)))


def seconds_of_day(hhmmss: str | Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text; null when it does not parse."""
    text = _c(hhmmss)
    parts = F.split(text, ":")
    ok = text.rlike(r"^\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$")
    secs = (
        F.element_at(parts, 1).cast("double") * 3600
        + F.element_at(parts, 2).cast("double") * 60
        + F.coalesce(F.element_at(parts, 3).cast("double"), F.lit(0.0))
    )
    return F.when(ok, secs)


def nan_to_null(col: str | Column) -> Column:
    """Treat a floating NaN as missing, as spreadsheets and pandas do."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def parse_timestamps(df: DataFrame, names, fmt: str | None = None) -> DataFrame:
    """``names`` read as zone-less timestamps: text in ISO form (or ``fmt``)
    is parsed, a missing value stays null, and text that does not parse
    raises (with ANSI mode on, as by default) rather than being guessed.
    Columns that already hold timestamps are left as they are."""
    out = df
    for name in names:
        t = df.schema[name].dataType
        if isinstance(t, TimestampNTZType):
            continue
        c = F.col(name)
        parsed = F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)
        out = out.withColumn(name, parsed)
    return out
