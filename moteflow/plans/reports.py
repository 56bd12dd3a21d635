"""Report jobs over the stored tables: statistics, slots, frequent values.

Every job takes a Spark session and the folder holding the tables and
returns a DataFrame.  The reference time "now" of a trailing period is the
newest stored time; it is computed first as one scalar, so the period bound
is a literal that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.functions.domain import TEMPERATURE
from moteflow.functions.numbers import round_tenth
from moteflow.functions.timeparts import utc_day
from moteflow.operators import frequent as freq
from moteflow.operators import places, readings, slots, stats
from moteflow.session import new_work_dir, utc_session
from moteflow.sources import sinks, tables


def _valid(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    stored = tables.stored_readings(spark, folder)
    return stored, readings.valid_stored(stored)


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    placed = places.placements(tables.mote_locations(spark, folder))
    space_dim = places.spaces(tables.space_registry(spark, folder))
    return placed, space_dim


def _temperature(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("sensor_type") == TEMPERATURE)


# ---- statistics over a trailing period ------------------------------------

def report_stats(spark: SparkSession, folder: str, level: str, sensor_type: int = 0,
                 period_days: int = 7, rounded: bool = False) -> DataFrame:
    """Min, max and mean of one sensor type over the trailing period at one level."""
    utc_session(spark)
    stored, valid = _valid(spark, folder)
    now = readings.latest_time(stored)
    placed, space_dim = _dims(spark, folder) if level != "city" else (None, None)
    out = stats.reading_stats(valid, placed, space_dim, now, sensor_type, level, period_days, rounded)
    key = {"space": ["space_id"], "municipality": ["municipality"], "city": []}[level]
    out = out.select(*key, "n", "min_value", "max_value", "mean_value")
    # Report rows come in place order; the result has one row per place.
    return out.orderBy(*key) if key else out


def report_stats_space(spark: SparkSession, folder: str, sensor_type: int = 0, period_days: int = 7) -> DataFrame:
    return report_stats(spark, folder, "space", sensor_type, period_days)


def report_stats_municipality(spark: SparkSession, folder: str, sensor_type: int = 0,
                              period_days: int = 7) -> DataFrame:
    return report_stats(spark, folder, "municipality", sensor_type, period_days)


def report_stats_city(spark: SparkSession, folder: str, sensor_type: int = 0, period_days: int = 7) -> DataFrame:
    return report_stats(spark, folder, "city", sensor_type, period_days)


def report_stats_rounded(spark: SparkSession, folder: str, sensor_type: int = 0,
                         period_days: int = 7) -> DataFrame:
    return report_stats(spark, folder, "municipality", sensor_type, period_days, rounded=True)


def stats_all_presets(spark: SparkSession, folder: str) -> DataFrame:
    """City statistics for every sensor type and preset period, one shared now."""
    utc_session(spark)
    stored, valid = _valid(spark, folder)
    return stats.city_stats_all_presets(valid, readings.latest_time(stored))


def stats_type_overview(spark: SparkSession, folder: str, period_days: int = 7) -> DataFrame:
    """Per-municipality statistics of all four sensor types over one period."""
    utc_session(spark)
    stored, valid = _valid(spark, folder)
    placed, space_dim = _dims(spark, folder)
    out = stats.stats_by_type(valid, placed, space_dim, readings.latest_time(stored), period_days)
    return out.select("sensor_type", "municipality", "n", "min_value", "max_value", "mean_value")


# ---- daytime / nighttime slots ----------------------------------------------

def report_slots(spark: SparkSession, folder: str, level: str, privacy: str | None = "public",
                 period_days: int = 30) -> DataFrame:
    """Slot labels at one level; ``now`` is the newest valid temperature time."""
    utc_session(spark)
    _, valid = _valid(spark, folder)
    now = readings.latest_time(_temperature(valid))
    placed, space_dim = _dims(spark, folder)
    out = slots.classify_slots(valid, placed, space_dim, now, level, privacy, period_days)
    key = {"space": ["space_id"], "municipality": ["municipality"], "city": []}[level]
    if privacy is None:
        key = ["privacy"] + key
    return out.select(*key, "slot", "n", "mean_value", "label").orderBy(*key, "slot")


def report_slots_space(spark: SparkSession, folder: str, privacy: str = "public", period_days: int = 30) -> DataFrame:
    return report_slots(spark, folder, "space", privacy, period_days)


def report_slots_municipality(spark: SparkSession, folder: str, privacy: str = "public",
                              period_days: int = 30) -> DataFrame:
    return report_slots(spark, folder, "municipality", privacy, period_days)


def report_slots_city(spark: SparkSession, folder: str, privacy: str = "public", period_days: int = 30) -> DataFrame:
    return report_slots(spark, folder, "city", privacy, period_days)


def slots_both_privacy(spark: SparkSession, folder: str, period_days: int = 30) -> DataFrame:
    return report_slots(spark, folder, "municipality", None, period_days)


def slot_grid(spark: SparkSession, folder: str, privacy: str = "public", period_days: int = 30) -> DataFrame:
    """Dense municipality x slot label grid; slots are those of any valid temperature row."""
    labels = report_slots_municipality(spark, folder, privacy, period_days)
    _, valid = _valid(spark, folder)
    all_slots = slots.with_slot(_temperature(valid)).select("slot")
    return slots.slot_grid(labels, all_slots, "municipality")


def city_summary_label(spark: SparkSession, folder: str, privacy: str = "public", period_days: int = 30) -> DataFrame:
    return slots.summary_label(report_slots_city(spark, folder, privacy, period_days))


def slot_of_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Slot of day of every valid stored reading."""
    utc_session(spark)
    _, valid = _valid(spark, folder)
    return slots.with_slot(valid).select("doc_id", "slot")


def rounded_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid stored measurement with its exact one-decimal rounding."""
    _, valid = _valid(spark, folder)
    return valid.select("doc_id", "measurement", round_tenth(F.col("measurement")).alias("rounded"))


# ---- frequent values ---------------------------------------------------------

def _rounded_temperature(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    _, valid = _valid(spark, folder)
    return freq.rounded_values(_temperature(valid).select("read_time", "measurement"))


def window_value_counts(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                        slide=freq.DEFAULT_SLIDE) -> DataFrame:
    out = freq.window_value_counts(_rounded_temperature(spark, folder), size, slide)
    return out.select("window_start", "window_end", "measurement", "n")


def window_distinct_values(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                           slide=freq.DEFAULT_SLIDE) -> DataFrame:
    return freq.window_distinct_values(_rounded_temperature(spark, folder), size, slide)


def window_relative_frequency(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                              slide=freq.DEFAULT_SLIDE) -> DataFrame:
    return freq.window_relative_frequency(_rounded_temperature(spark, folder), size, slide)


def frequent_values(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE, slide=freq.DEFAULT_SLIDE,
                    k: float = 5) -> DataFrame:
    return freq.frequent_values(_rounded_temperature(spark, folder), size, slide, k)


def frequent_values_per_batch(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                              slide=freq.DEFAULT_SLIDE, k: float = 5) -> DataFrame:
    return freq.frequent_values_per_batch(_rounded_temperature(spark, folder), size, slide, k)


def latest_frequent_window(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                           slide=freq.DEFAULT_SLIDE, k: float = 5) -> DataFrame:
    values = _rounded_temperature(spark, folder)
    return freq.latest_window(values, readings.latest_time(values), size, slide, k)


def approx_frequent_values(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                           slide=freq.DEFAULT_SLIDE, k: float = 5) -> DataFrame:
    return freq.approx_frequent_values(_rounded_temperature(spark, folder), size, slide, k)


def approx_distinct_values_per_window(spark: SparkSession, folder: str, size=freq.DEFAULT_SIZE,
                                      slide=freq.DEFAULT_SLIDE) -> DataFrame:
    return freq.approx_distinct_per_window(_rounded_temperature(spark, folder), size, slide)


def frequent_values_daily(spark: SparkSession, folder: str, k: float = 2) -> DataFrame:
    """One-degree temperature ranges that are frequent within 24 hours, most frequent first."""
    utc_session(spark)
    _, valid = _valid(spark, folder)
    return freq.frequent_ranges(_temperature(valid).select("read_time", "measurement"), k=k)


def report_frequent_latest(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return freq.latest_snapshot(tables.freq_snapshots(spark, folder)).select(
        "measurement", "frequency", "snap_time")


# ---- readings, placements and their faults ------------------------------------

def earliest_readings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    utc_session(spark)
    return readings.earliest(tables.stored_readings(spark, folder), n)


def latest_readings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    utc_session(spark)
    return readings.latest(tables.stored_readings(spark, folder), n)


def readings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading with its space, municipality and privacy (nulls when unplaced)."""
    utc_session(spark)
    _, valid = _valid(spark, folder)
    placed, space_dim = _dims(spark, folder)
    return places.attach_places(valid, placed, space_dim).select(
        "doc_id", "read_time", "sensor_id", "sensor_type", "measurement",
        "space_id", "municipality", "privacy")


def unplaced_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors with valid readings but no placement; aggregated before the anti-join."""
    utc_session(spark)
    _, valid = _valid(spark, folder)
    placed = places.placements(tables.mote_locations(spark, folder))
    per_sensor = valid.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("read_time").alias("first_time"), F.max("read_time").alias("last_time"))
    return per_sensor.join(placed.select("sensor_id"), "sensor_id", "left_anti")


def space_dimension_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the dimensions and return the combined listing, one row per placed sensor.

    Overwrites the sensor and space tables under ``out`` (by default a new
    folder under the checkpoint folder), exports the listing as text, and
    stores the faulty lines and duplicate placements for review.
    """
    out = out or new_work_dir(spark, "dimensions")
    locations = tables.mote_locations(spark, folder)
    placed, space_dim = _dims(spark, folder)
    sinks.write_dimensions(placed, space_dim, out)
    listing = places.space_listing(spark.read.parquet(f"{out}/sensors"), spark.read.parquet(f"{out}/spaces"))
    sinks.write_listing(listing, f"{out}/listing")
    places.faulty_locations(locations).write.mode("overwrite").parquet(f"{out}/faulty_lines")
    places.duplicate_placements(locations).write.mode("overwrite").parquet(f"{out}/duplicates")
    return listing


def faulty_location_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Location lines that place no sensor, each with the first check it fails."""
    return places.faulty_locations(tables.mote_locations(spark, folder))


def duplicate_placements(spark: SparkSession, folder: str) -> DataFrame:
    return places.duplicate_placements(tables.mote_locations(spark, folder))


def unregistered_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return places.unregistered_spaces(tables.mote_locations(spark, folder), tables.space_registry(spark, folder))


def sensor_dispatch_audit(spark: SparkSession, folder: str, n_sensors: int = 100_000) -> DataFrame:
    """Sensor ids that the location files do not place exactly once, against the expected 1..``n_sensors``."""
    return places.dispatch_audit(tables.mote_locations(spark, folder), n_sensors)


def sensor_outages(spark: SparkSession, folder: str, gap: str = "24 hours") -> DataFrame:
    """Silences of every sensor longer than ``gap``, with the time it came back, if it did."""
    utc_session(spark)
    stored, valid = _valid(spark, folder)
    return readings.outages(valid, readings.latest_time(stored), gap)


def readings_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored readings without copies, written as a table partitioned by UTC event date.

    The table goes to ``out`` (by default a new folder under the checkpoint
    folder).  Only the dates that occur are replaced there, so one that covers
    a few dates can be repaired by itself.
    """
    utc_session(spark)
    out = out or new_work_dir(spark, "repaired-readings")
    kept = readings.without_copies(tables.stored_readings(spark, folder))
    # Rebalancing keeps a date's files few, and splits a date that is much larger than others.
    (kept.withColumn("day", utc_day(F.col("read_time"))).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.parquet(out).select(*kept.columns)


def assign_spaces_by_hash(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    located = places.located_spaces(tables.mote_locations(spark, folder))
    return places.assign_by_hash(located, seed)
