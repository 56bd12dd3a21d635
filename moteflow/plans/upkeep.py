"""Jobs that watch over the sensors, the spaces and the store: faults, trends and repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.functions.domain import TEMPERATURE
from moteflow.operators import health, parse, places, readings
from moteflow.operators.ranks import order_statistics
from moteflow.session import new_work_dir, path_exists, utc_session
from moteflow.sources import tables

LAGS = {"lag_p50": 50, "lag_p95": 95, "lag_p99": 99, "lag_max": 100}


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return readings.valid_stored(tables.stored_readings(utc_session(spark), folder))


def _temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).where(F.col("sensor_type") == TEMPERATURE)


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    return places.placements(tables.mote_locations(spark, folder))


def implausible_temperatures(spark: SparkSession, folder: str, limit: float = 10.0) -> DataFrame:
    """Temperature readings more than ``limit`` degrees from the city's median of the same hour."""
    return health.implausible(_temperatures(spark, folder), limit)


def landing_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many seconds after their event time readings land, per sensor type: percentiles and maximum."""
    landed = parse.tagged_readings(tables.landed_lines(utc_session(spark), folder), keys=("landed_at",))
    lag = F.unix_micros("landed_at") - F.unix_micros("read_time")
    profile = order_statistics(landed.select("sensor_type", lag.alias("lag")), ("sensor_type",), "lag", LAGS)
    return profile.select("sensor_type", "n", *[(F.col(c) / 1e6).alias(c) for c in LAGS])


def sensor_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each temperature sensor usually reads above or below the others of its space."""
    return health.bias(_temperatures(spark, folder), _placed(spark, folder))


def heated_empty_spaces(spark: SparkSession, folder: str, quiet: str = "1 hour") -> DataFrame:
    """How often each space was at daytime temperature while nobody had moved there for ``quiet``."""
    return health.heated_while_empty(_valid(spark, folder), _placed(spark, folder), quiet)


def battery_outlook(spark: SparkSession, folder: str, period_days: int = 30, ahead_days: int = 14) -> DataFrame:
    """Each sensor's battery voltage now and in ``ahead_days``, by its trend over the trailing period."""
    stored = tables.stored_readings(utc_session(spark), folder)
    return health.battery_trend(readings.stored_voltages(stored), _placed(spark, folder), readings.latest_time(stored), period_days, ahead_days)


def readings_backfill(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add the raw feed's readings that the store lacks; returns those that this run added.

    They are appended to ``out/readings``, which counts as part of the store
    (by default a new folder under the checkpoint folder), so a load can be
    repeated or done in parts.  Faulty lines replace those in ``out/rejects``.
    """
    out = out or new_work_dir(utc_session(spark), "backfill")
    raw = tables.raw_feed(spark, folder)
    columns = ["sensor_type", "read_time", "sensor_key", "measurement", "voltage"]
    stored = tables.stored_readings(spark, folder).select(*columns)
    if path_exists(spark, f"{out}/readings"):
        stored = stored.unionByName(spark.read.parquet(f"{out}/readings").select(*columns))
    added = new_work_dir(spark, "backfilled")
    readings.not_stored(parse.raw_readings(raw), stored).write.parquet(added)
    new = spark.read.parquet(added)
    key = F.concat_ws("-", "sensor_id", "sensor_type").alias("sensor_key")
    new.select("line_no", "sensor_type", "read_time", key, "measurement", "voltage").write.mode("append").parquet(f"{out}/readings")
    parse.raw_rejects(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    return new
