"""Live aggregates kept by Structured Streaming state.

Daily statistics and slot-of-day means are running aggregations over the
whole stream: Spark keeps one state row per key (count, sum, min, max) and,
in update mode, hands each micro-batch the keys it changed.  Those rows are
appended under the batch id (overwritten on retry), and the current table is
each key's row from its latest batch.  State grows with the number of keys
(days x municipalities x types, or privacy x municipalities x slots), not
with the readings.

The watermarked frequent-value stream instead chains append-mode
aggregations (pane x value, window x value, window) behind a lateness bound:
each window is emitted once, when the watermark passes its end, and lines
later than the bound are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.functions.domain import TEMPERATURE, day_night_label
from moteflow.functions.numbers import round_tenth
from moteflow.functions.timeparts import slot_of_day, utc_day
from moteflow.session import path_exists
from moteflow.streaming.ingest import DEFAULT_TRIGGER, start_stateful, with_trigger


class UpsertLog:
    """``foreachBatch`` sink: changed aggregate rows appended under their batch id."""

    def __init__(self, path: str, keys: tuple[str, ...]):
        self.path = path
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Each key's latest aggregate row."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values), "batch_id").alias("v")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, "v.*")


def placed_readings(readings: DataFrame, placed: DataFrame, space_dim: DataFrame) -> DataFrame:
    """Stream-static join: readings of placed sensors in registered spaces."""
    return (readings.join(placed.select("sensor_id", "space_id"), "sensor_id")
            .join(space_dim, "space_id"))


def daily_stats(readings: DataFrame, placed: DataFrame, space_dim: DataFrame) -> DataFrame:
    """Running daily count, sum, min and max per municipality and sensor type."""
    joined = placed_readings(readings, placed, space_dim).where(F.col("municipality").isNotNull())
    return (joined.groupBy(utc_day(F.col("read_time")).alias("day"), "municipality", "sensor_type")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("measurement").alias("total"),
                 F.min("measurement").alias("min_value"), F.max("measurement").alias("max_value")))


def slot_means(readings: DataFrame, placed: DataFrame, space_dim: DataFrame) -> DataFrame:
    """Running temperature count and sum per privacy class, municipality and slot."""
    joined = (placed_readings(readings.where(F.col("sensor_type") == TEMPERATURE), placed, space_dim)
              .where(F.col("municipality").isNotNull() & F.col("privacy").isNotNull()))
    return (joined.groupBy("privacy", "municipality", slot_of_day(F.col("read_time")).alias("slot"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("measurement").alias("total")))


def newest_readings(readings: DataFrame) -> DataFrame:
    """Newest reading per sensor and type, of those not dated after their own landing.

    Equal times go to the later landing, then the greater measurement, then the greater voltage.
    """
    newest = F.max(F.struct("read_time", "landed_at", "measurement", "voltage")).alias("newest")
    return readings.where(F.col("read_time") <= F.col("landed_at")).groupBy("sensor_id", "sensor_type").agg(newest)


def start_update_log(aggregated: DataFrame, log: UpsertLog, checkpoint: str,
                     trigger=DEFAULT_TRIGGER, state_partitions: int | None = None) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(log)
              .option("checkpointLocation", checkpoint))
    return start_stateful(with_trigger(writer, trigger), aggregated.sparkSession, state_partitions)


def daily_stats_table(log: UpsertLog, spark: SparkSession) -> DataFrame:
    cur = log.current(spark, "day date, municipality int, sensor_type int, n bigint, total double, "
                             "min_value double, max_value double")
    return cur.select("day", "municipality", "sensor_type", F.col("n").cast("bigint").alias("n"),
                      "min_value", "max_value", (F.col("total") / F.col("n")).alias("mean_value"))


def slot_means_table(log: UpsertLog, spark: SparkSession) -> DataFrame:
    cur = log.current(spark, "privacy string, municipality int, slot int, n bigint, total double")
    mean = F.col("total") / F.col("n")
    return cur.select("privacy", "municipality", "slot", F.col("n").cast("bigint").alias("n"),
                      mean.alias("mean_value"), day_night_label(mean).alias("label"))


def sensor_status_table(log: UpsertLog, spark: SparkSession) -> DataFrame:
    cur = log.current(spark, "sensor_id bigint, sensor_type int, "
                             "newest struct<read_time: timestamp, landed_at: timestamp, measurement: double, voltage: double>")
    return cur.select("sensor_id", "sensor_type", "newest.read_time", "newest.measurement", "newest.voltage", "newest.landed_at")


def frequent_watermarked(readings: DataFrame, lateness: str = "10 minutes", size: str = "1 hour",
                         slide: str = "30 seconds", k: float = 5) -> DataFrame:
    """Frequent rounded temperatures per window, each window emitted once when closed.

    Three chained append-mode aggregations: counts per pane and value, per
    window and value (windows over the panes' times), then per window with
    the value counts gathered into a list bounded by the distinct values of
    one window.  Rows later than ``lateness`` behind the newest event time
    seen are dropped by the watermark.
    """
    values = (readings.where(F.col("sensor_type") == TEMPERATURE)
              .select("read_time", round_tenth(F.col("measurement")).alias("measurement"))
              .withWatermark("read_time", lateness))
    panes = (values.groupBy(F.window("read_time", slide).alias("pane"), "measurement")
             .agg(F.count(F.lit(1)).alias("n"), F.max("read_time").alias("last_ts")))
    per_value = (panes.groupBy(F.window(F.window_time("pane"), size, slide).alias("w"), "measurement")
                 .agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts")))
    per_window = (per_value.groupBy("w")
                  .agg(F.collect_list(F.struct("measurement", "n")).alias("vals"),
                       F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_distinct"),
                       F.max("last_ts").alias("last_ts")))
    return (per_window.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                              F.inline("vals"), F.col("total").cast("bigint").alias("total"),
                              F.col("n_distinct").cast("bigint").alias("n_distinct"), "last_ts")
            .where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total"))
            .select("window_start", "window_end", "measurement", F.col("n").cast("bigint").alias("n"),
                    "total", "n_distinct", (F.col("n") / F.col("total")).alias("frequency"), "last_ts"))
