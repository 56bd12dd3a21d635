"""Daytime or nighttime temperature for each 15-minute slot of the day.

Temperature readings of placed sensors in spaces of one privacy class are
pooled over all days of the trailing period per slot and place; a slot whose
mean is below 19.5 runs at nighttime temperature.  As in the statistics
report, readings are reduced per (sensor, slot) before they meet the
dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moteflow.functions.domain import (
    NIGHT_THRESHOLD,
    PRIVACY_CLASSES,
    SLOT_PERIOD_DAYS,
    SLOTS_PER_DAY_RANGE,
    TEMPERATURE,
    check_period,
    day_night_label,
)
from moteflow.functions.timeparts import slot_of_day
from moteflow.operators.readings import in_trailing_period

LEVELS = ("space", "municipality", "city")


def with_slot(readings: DataFrame, wrap_midnight: bool = True) -> DataFrame:
    """Add the right-closed 15-minute ``slot`` of each reading's time."""
    return readings.withColumn("slot", slot_of_day(F.col("read_time"), wrap_midnight))


def _slot_partials(readings: DataFrame, now: Column, period_days: int, wrap_midnight: bool) -> DataFrame:
    chosen = readings.where((F.col("sensor_type") == TEMPERATURE) & in_trailing_period(now, period_days))
    return (with_slot(chosen, wrap_midnight).groupBy("sensor_id", "slot")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("measurement").alias("total")))


def _label(df: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    out = df.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"),
                                (F.sum("total") / F.sum("n")).alias("mean_value"))
    return out.withColumn("label", day_night_label(F.col("mean_value"), threshold))


def classify_slots(readings: DataFrame, placed: DataFrame, space_dim: DataFrame, now: Column,
                   level: str = "municipality", privacy: str | None = "public",
                   period_days: int = 30, threshold: float = NIGHT_THRESHOLD,
                   wrap_midnight: bool = True) -> DataFrame:
    """Slot labels per space, per municipality or for the city.

    ``readings`` are valid readings; ``now`` the newest temperature time.
    Only placed sensors in spaces whose normalised privacy is ``privacy``
    count, at every level; the municipality level also drops spaces without
    a municipality code.  With ``privacy=None`` both classes are reported
    side by side with a ``privacy`` column.
    """
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    check_period(period_days, SLOT_PERIOD_DAYS)
    parts = _slot_partials(readings, now, period_days, wrap_midnight)
    dims = space_dim.select("space_id", "municipality", "privacy")
    if privacy is None:
        dims = dims.where(F.col("privacy").isin(*PRIVACY_CLASSES))
    else:
        if privacy not in PRIVACY_CLASSES:
            raise ValueError(f"privacy must be one of {PRIVACY_CLASSES}")
        dims = dims.where(F.col("privacy") == privacy)
    placed_parts = (parts.join(placed.select("sensor_id", "space_id"), "sensor_id", "inner")
                    .join(dims, "space_id", "inner"))
    keys = {"space": ["space_id"], "municipality": ["municipality"], "city": []}[level]
    if level == "municipality":
        placed_parts = placed_parts.where(F.col("municipality").isNotNull())
    if privacy is None:
        keys = ["privacy"] + keys
    return _label(placed_parts, keys + ["slot"], threshold)


def slot_grid(labels: DataFrame, all_slots: DataFrame, place: str = "municipality") -> DataFrame:
    """The dense place x slot grid of labels; cells without readings get null.

    ``labels`` is a ``classify_slots`` result and ``all_slots`` the slots to
    show (one column ``slot``).  Each place is expanded over the 96 possible
    slots and semi-joined to the wanted ones, so the grid is built with
    bounded equi-joins only.
    """
    places = labels.select(place).distinct()
    cells = (places.withColumn("slot", F.explode(F.sequence(F.lit(SLOTS_PER_DAY_RANGE[0]),
                                                            F.lit(SLOTS_PER_DAY_RANGE[1]))))
             .join(all_slots.select("slot").distinct(), "slot", "left_semi"))
    return (cells.join(labels.select(place, "slot", "label"), [place, "slot"], "left")
            .select(place, "slot", "label"))


def summary_label(city_labels: DataFrame) -> DataFrame:
    """The city's one-word summary: the label of its highest slot with data."""
    return (city_labels.agg(F.max("slot").alias("slot"), F.max_by("label", "slot").alias("label"))
            .where(F.col("slot").isNotNull()))
