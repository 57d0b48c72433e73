"""Hours of weekly shifts that fall inside a time window, in closed form.

A schedule gives a daily shift (START-END, ending next day when END <= START)
on the weekdays whose flag is 1; a shift belongs to the day it starts on.
Rather than exploding one row per day of the window, the overlap is the
difference of a cumulative function: ``G(t)`` is the shift time between a
fixed Monday and ``t``. Full shifts are counted with integer arithmetic on a
7-bit weekday mask (whole weeks times the working days, plus the working days
of the last partial week), and at most one shift is cut by ``t`` (a shift
lasts at most 24 hours). Every request costs a handful of arithmetic ops
whatever its length.

The inputs come in two halves that are staged where they are cheapest: the
shift terms once per schedule row (``shift_terms``), the window terms once per
request (``window_terms``); only ``staged_overlap`` runs per (request,
candidate) pair after a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.time import hours_between, seconds_of_day
from lexistaff.schemas import WEEKDAY_FLAGS

# A Monday long before any data; positions are counted in hours from here.
EPOCH = "1900-01-01 00:00:00"

# Names of the staged helper columns.
SHIFT_TERMS = ("_sh_s", "_sh_len", "_sh_mask")
WINDOW_TERMS = ("_sh_a", "_sh_b")


def _epoch() -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{EPOCH}'")


def shift_terms(shift_start: str, shift_end: str, flag_cols=WEEKDAY_FLAGS) -> list[Column]:
    """``_sh_s`` (start hour), ``_sh_len`` (length in hours, null when a time
    is missing or unreadable) and ``_sh_mask`` (bit ``d`` set when weekday
    ``d``, Monday 0, has the shift; a null flag means off)."""
    s = seconds_of_day(shift_start) / 3600.0
    e = seconds_of_day(shift_end) / 3600.0
    length = F.when(e > s, e - s).otherwise(e - s + 24.0)
    mask = F.lit(0)
    for day, flag in enumerate(flag_cols):
        mask = mask + F.when(F.col(flag) == 1, F.lit(1 << day)).otherwise(F.lit(0))
    return [s.alias("_sh_s"), length.alias("_sh_len"), mask.alias("_sh_mask")]


def window_terms(window_start: str, window_end: str) -> list[Column]:
    """``_sh_a`` and ``_sh_b``: the window's ends in hours since the epoch."""
    return [hours_between(_epoch(), window_start).alias("_sh_a"),
            hours_between(_epoch(), window_end).alias("_sh_b")]


def _cumulative(x: Column, start_h: Column, length_h: Column, mask: Column) -> Column:
    """Shift hours in [epoch, epoch + x hours), with negative counts before it."""
    # shifts of days k = 0, 1, ... after the epoch that have fully ended by x
    ended = F.floor((x - start_h - length_h) / 24) + 1
    weeks = F.floor(ended / 7)
    rest = (ended - weeks * 7).cast("int")
    working_days = F.bit_count(mask)
    in_rest = F.bit_count(mask.bitwiseAND(F.call_function("shiftleft", F.lit(1), rest) - 1))
    full = weeks * working_days + in_rest
    current = F.call_function("shiftright", mask, rest).bitwiseAND(F.lit(1))
    cut = F.least(F.greatest(x - (ended * 24 + start_h), F.lit(0.0)), length_h)
    return length_h * full + current * cut


def staged_overlap(shift: Column | None = None) -> Column:
    """Hours of the shift inside the window, from the staged helper columns.
    The shift terms may also be fields of the struct ``shift``."""
    s, length, mask = (F.col(c) if shift is None else shift[c] for c in SHIFT_TERMS)
    a, b = F.col("_sh_a"), F.col("_sh_b")
    gap = _cumulative(b, s, length, mask) - _cumulative(a, s, length, mask)
    return (F.when(s.isNull() | length.isNull() | a.isNull() | b.isNull() | (b <= a), F.lit(0.0))
            .otherwise(F.greatest(gap, F.lit(0.0))))


def with_shift_overlap(df: DataFrame, out: str, window_start: str, window_end: str,
                       shift_start: str, shift_end: str, flag_cols=WEEKDAY_FLAGS) -> DataFrame:
    """Add ``out``: hours of the weekly shifts inside ``[window_start, window_end)``,
    when shift and window sit on the same rows already."""
    staged = df.select("*", *shift_terms(shift_start, shift_end, flag_cols),
                       *window_terms(window_start, window_end))
    return staged.withColumn(out, staged_overlap()).drop(*SHIFT_TERMS, *WINDOW_TERMS)
