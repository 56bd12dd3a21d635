"""Time arithmetic on epoch microseconds, independent of the session time zone.

Slots, days, panes and windows are all aligned to the Unix epoch in UTC, so
each is computed from ``unix_micros`` with integer arithmetic.  This keeps the
results the same on every cluster whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_SLOT = 900 * MICROS_PER_SECOND
SLOTS_PER_DAY = 96


def slot_of_day(ts: Column, wrap_midnight: bool = True) -> Column:
    """15-minute slot of the day, closed on the right.

    ``4 * hour + minute // 15``, minus one when the time lies exactly on a
    quarter hour, so 00:15:00.000 is slot 0 and 00:15:00.001 is slot 1.
    Exactly midnight is slot 95, or -1 with ``wrap_midnight=False``.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    slot = F.pmod(micros - 1, F.lit(MICROS_PER_DAY)).cast("long") / F.lit(MICROS_PER_SLOT)
    slot = F.floor(slot).cast("int")
    if wrap_midnight:
        return slot
    return F.when(of_day == 0, F.lit(-1)).otherwise(slot)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def align_micros(ts: Column, step_micros: int) -> Column:
    """Start, in epoch microseconds, of the step-sized interval holding ``ts``."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step_micros))


def seconds(text_or_seconds) -> int:
    """Seconds in a duration given as a number or as text like ``'30 seconds'``."""
    if isinstance(text_or_seconds, (int, float)):
        return int(text_or_seconds)
    value, unit = str(text_or_seconds).split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(value) * factor)
