"""Condition of the sensors and of the spaces they watch, from the readings themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moteflow.functions.domain import MOVEMENT, NIGHT_THRESHOLD, TEMPERATURE
from moteflow.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, align_micros, seconds
from moteflow.operators.ranks import order_statistics

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _hour() -> Column:
    return align_micros(F.col("read_time"), MICROS_PER_HOUR).alias("hour")


def implausible(temperatures: DataFrame, limit: float = 10.0) -> DataFrame:
    """Readings more than ``limit`` degrees away from the median of their UTC clock hour, with that ``hour_median``."""
    hourly = temperatures.select("*", _hour())
    medians = order_statistics(hourly, ("hour",), "measurement", {"hour_median": 50}).drop("n")
    return (hourly.join(medians, "hour").where(F.abs(F.col("measurement") - F.col("hour_median")) > F.lit(limit))
            .select("doc_id", "sensor_id", "read_time", "measurement", "hour_median"))


def bias(temperatures: DataFrame, placed: DataFrame) -> DataFrame:
    """How far each sensor usually reads from the others of its space.

    In every hour in which several sensors of a space report, a sensor's gap is
    its hourly mean minus the mean of the others' hourly means.  Its ``bias`` is
    the median of its ``n_hours`` gaps.  Readings are reduced to hourly means
    before sensors are compared.
    """
    means = temperatures.groupBy("sensor_id", _hour()).agg(F.avg("measurement").alias("mean"))
    placed_means = means.join(placed.select("sensor_id", "space_id"), "sensor_id")
    together = Window.partitionBy("space_id", "hour")
    # The others are added up from both sides: subtracting from a common total would lose digits beside a huge value.
    others = sum(F.coalesce(F.sum("mean").over(together.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
                 for order in (F.col("sensor_id"), F.col("sensor_id").desc()))
    gaps = (placed_means.select("sensor_id", "space_id", "mean", others.alias("others"), F.count(F.lit(1)).over(together).alias("k"))
            .where("k > 1").withColumn("gap", F.col("mean") - F.col("others") / (F.col("k") - 1)))
    return order_statistics(gaps, ("sensor_id", "space_id"), "gap", {"bias": 50}).select(
        "sensor_id", "space_id", F.col("n").alias("n_hours"), "bias")


def heated_while_empty(valid: DataFrame, placed: DataFrame, quiet="1 hour") -> DataFrame:
    """Per space, temperature readings of known occupancy, those taken while it was empty, and the warm ones of these.

    Occupancy is known if the space has a movement reading in the ``quiet``
    period up to the temperature reading; it is empty if none of them is above
    0.  Both follow from the times of the last movement reading and of the last
    one above 0.  Time is cut into blocks of that period, and each block hands
    these two times to the next, so a space is never put in order as a whole.
    """
    span = seconds(quiet) * MICROS_PER_SECOND
    moved = F.col("sensor_type") == MOVEMENT
    rows = (valid.where(F.col("sensor_type").isin(TEMPERATURE, MOVEMENT)).join(placed.select("sensor_id", "space_id"), "sensor_id")
            .select("space_id", F.unix_micros("read_time").alias("at"), align_micros(F.col("read_time"), span).alias("block"),
                    F.when(~moved, F.col("measurement")).alias("temperature"),
                    F.when(moved, F.unix_micros("read_time")).alias("sensed"),
                    F.when(moved & (F.col("measurement") > 0), F.unix_micros("read_time")).alias("active")))
    handed_on = (rows.where("sensed is not null").groupBy("space_id", (F.col("block") + span).alias("block"))
                 .agg(F.max("sensed").alias("sensed"), F.max("active").alias("active"))
                 .withColumn("at", F.col("sensed")).withColumn("temperature", F.lit(None).cast("double")))
    so_far = Window.partitionBy("space_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = F.col("at") - F.lit(span)
    known = (rows.unionByName(handed_on)
             .select("space_id", "at", "temperature", F.max("sensed").over(so_far).alias("sensed"), F.max("active").over(so_far).alias("active"))
             .where(F.col("temperature").isNotNull() & (F.col("sensed") > since)))
    empty = F.coalesce(F.col("active") <= since, F.lit(True))
    return known.groupBy("space_id").agg(
        F.count(F.lit(1)).alias("n_known"), F.count_if(empty).alias("n_empty"),
        F.count_if(empty & (F.col("temperature") >= NIGHT_THRESHOLD)).alias("n_heated_empty"))


def battery_trend(voltages: DataFrame, placed: DataFrame, now: Column, period_days: int = 30, ahead_days: int = 14) -> DataFrame:
    """Voltage of each sensor now and in ``ahead_days``, on the least-squares line through the trailing period.

    Sensors whose readings in the period span less than a day have no trend.
    Time is counted in days from ``now``, which keeps the sums small.
    """
    day = (F.unix_micros("read_time") - F.unix_micros(now)) / F.lit(float(MICROS_PER_DAY))
    recent = voltages.where(F.unix_micros("read_time") > F.unix_micros(now) - F.lit(period_days * MICROS_PER_DAY))
    lines = recent.withColumn("day", day).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("voltage", "day").alias("slope"),
        F.regr_intercept("voltage", "day").alias("voltage_now"),
        (F.unix_micros(F.max("read_time")) - F.unix_micros(F.min("read_time"))).alias("span"))
    return (lines.where(F.col("span") >= MICROS_PER_DAY).join(placed.select("sensor_id", "space_id"), "sensor_id", "left")
            .select("sensor_id", "space_id", "n", "voltage_now", (F.col("voltage_now") + F.col("slope") * ahead_days).alias("voltage_ahead")))
