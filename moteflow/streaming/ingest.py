"""The ingest streams: landed lines -> readings, rejects, timeslots, frequent values.

One read of the landing stream feeds every output; each output is its own
streaming query with its own checkpoint, so a stop and restart resumes each
exactly where its last committed micro-batch ended.

* readings, rejects and timeslots are append-only Parquet file sinks,
  partitioned by event date; the file sink commits each micro-batch
  atomically, so a restart neither loses nor repeats rows.
* frequent values are kept incrementally with ``foreachBatch``: every
  micro-batch adds its pane counts to the stored ones, then recomputes just
  the windows its panes fall in.  Late rows therefore count in every window
  they belong to, however late they land.  Both tables are kept in blocks of
  time, so a micro-batch opens only the days it touches; its writes are keyed
  by batch id and overwrite on retry, so a replayed batch is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.functions.domain import TEMPERATURE
from moteflow.functions.lines import keep_faulty, keep_valid, with_tagged_reading
from moteflow.functions.numbers import round_tenth
from moteflow.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, seconds, slot_of_day, utc_day
from moteflow.operators import frequent as freq
from moteflow.operators.parse import READING_COLUMNS
from moteflow.session import path_exists
from moteflow.streaming.history import BlockTable

DEFAULT_TRIGGER = "30 seconds"


@dataclass(frozen=True)
class IngestLayout:
    """Where one ingest deployment keeps its tables and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def start_stateful(writer, spark: SparkSession, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful streaming query with a chosen number of state partitions.

    The state store's partition count is fixed by the first run of a
    checkpoint, from the shuffle partition setting in force when the query
    starts; it defaults to the cluster's parallelism.  The session setting
    is restored once the query has started (the query keeps its own copy).
    """
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def with_trigger(writer, trigger):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def parse_landed(lines: DataFrame, allow_extra_fields: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
    """Parse a stream (or table) of landed lines; keeps ``keys`` and ``line`` and adds struct ``p``."""
    return with_tagged_reading(lines.select(*keys, "line"), "line", allow_extra_fields)


def readings_of(parsed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Valid parsed lines as readings with their event ``day``."""
    return keep_valid(parsed, *keys).select(*keys, *READING_COLUMNS).withColumn("day", utc_day(F.col("read_time")))


def rejects_of(parsed: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return keep_faulty(parsed, *keys, "line")


def timeslots_of(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("sensor_type") == TEMPERATURE)
            .withColumn("slot", slot_of_day(F.col("read_time"))))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger=DEFAULT_TRIGGER,
                    partition_by: tuple[str, ...] = ("day",), name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, committing each micro-batch atomically."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


# ---- frequent values, incrementally ----------------------------------------------


@dataclass(frozen=True)
class FrequentSettings:
    size: str = freq.DEFAULT_SIZE
    slide: str = freq.DEFAULT_SLIDE
    k: float = 5
    per_batch: bool = False


class FrequentUpdater:
    """``foreachBatch`` function keeping the frequent-values table current.

    Time is cut into buckets one window long.  A window starting in bucket
    ``b`` holds only panes of buckets ``b`` and ``b + 1``, and a pane of
    bucket ``b`` lies only in windows starting in ``b - 1`` or ``b``.  Each
    micro-batch therefore adds its pane counts to those stored, then
    recomputes every window starting in the buckets its panes touch from the
    panes of just those buckets and the next.

    Panes and results are stored in blocks of a day (or a window, if longer),
    of which a micro-batch opens and replaces only those it touches.  A block's
    size is bounded by its panes and distinct values, not by the readings.
    """

    def __init__(self, state_dir: str, settings: FrequentSettings):
        self.settings = settings
        self.size_us = seconds(settings.size) * MICROS_PER_SECOND
        self.block_buckets = max(1, MICROS_PER_DAY // self.size_us)
        self.panes = BlockTable(f"{state_dir}/panes")
        self.results = BlockTable(f"{state_dir}/results")

    def _with_block(self, df: DataFrame, micros: Column) -> DataFrame:
        bucket = F.floor(micros / F.lit(self.size_us)).cast("long")
        return df.withColumn("bucket", bucket).withColumn("block", self._block(F.col("bucket")))

    def _block(self, bucket: Column) -> Column:
        return F.floor(bucket / F.lit(self.block_buckets)).cast("long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, s = batch.sparkSession, self.settings
        values = batch.where(F.col("sensor_type") == TEMPERATURE).select(
            "read_time", round_tenth(F.col("measurement")).alias("measurement"))
        own = self._with_block(freq.pane_counts(values, s.slide), F.col("pane_us")).persist()
        try:
            buckets = own.select("bucket").distinct()
            near = buckets.select(F.explode(F.array(*[F.col("bucket") + i for i in (-1, 0, 1)])).alias("bucket")).distinct()
            touched = buckets.select(F.explode(F.array(F.col("bucket") - 1, "bucket")).alias("bucket")).distinct()
            # A few numbers: the blocks, each a day or more, that hold the micro-batch's own panes, windows and their panes.
            own_blocks, window_blocks, pane_blocks = (
                sorted(row[0] for row in df.select(self._block(F.col("bucket"))).distinct().collect()) for df in (buckets, touched, near))
            if not own_blocks:
                return
            stored = self.panes.read(spark, own_blocks, batch_id)
            both = own.drop("block") if stored is None else own.drop("block").unionByName(stored)
            merged = both.groupBy("pane_us", "measurement", "bucket").agg(F.sum("n").alias("n"), F.max("last_ts").alias("last_ts"))
            self.panes.replace(merged.withColumn("block", self._block(F.col("bucket"))), own_blocks, batch_id, "bucket")
            history = self.panes.read(spark, pane_blocks, batch_id + 1).join(near, "bucket", "left_semi").drop("bucket")
            rows = self._with_block(freq.frequent_from_panes(history, s.size, s.slide, s.k, s.per_batch), F.unix_micros("window_start"))
            rows = rows.join(touched, "bucket", "left_semi")
            before = self.results.read(spark, window_blocks, batch_id)
            if before is not None:
                rest = before.join(touched, "bucket", "left_anti")
                rows = rows.unionByName(rest.withColumn("block", self._block(F.col("bucket"))))
            self.results.replace(rows, window_blocks, batch_id, "bucket")
        finally:
            own.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The frequent-values table now."""
        columns = (["pane_start"] if self.settings.per_batch else []) + list(freq.FREQUENT_COLUMNS)
        rows = self.results.read(spark)
        return _empty(spark, self.settings.per_batch) if rows is None else rows.select(*columns)


def _empty(spark: SparkSession, per_batch: bool) -> DataFrame:
    cols = ("pane_start timestamp, " if per_batch else "") + (
        "window_start timestamp, window_end timestamp, measurement double, n bigint, total bigint, "
        "n_distinct bigint, frequency double, last_ts timestamp")
    return spark.createDataFrame([], cols)


def start_frequent_sink(readings: DataFrame, updater: FrequentUpdater, checkpoint: str,
                        trigger=DEFAULT_TRIGGER, name: str | None = None) -> StreamingQuery:
    writer = (readings.select("read_time", "sensor_type", "measurement").writeStream
              .foreachBatch(updater).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


# ---- all outputs from one landing stream ------------------------------------------------


@dataclass
class IngestJob:
    """A running set of ingest streams over one landing stream."""

    layout: IngestLayout
    queries: list[StreamingQuery]
    frequent: FrequentUpdater | None

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_ingest(lines: DataFrame, layout: IngestLayout, outputs=("readings", "rejects", "timeslots", "frequent"),
                 trigger=DEFAULT_TRIGGER, allow_extra_fields: bool = False,
                 frequent: FrequentSettings = FrequentSettings(), keys: tuple[str, ...] = ()) -> IngestJob:
    """Start the ingest streams over a stream of landed lines (a ``line`` column).

    Readings and rejects keep the columns named in ``keys``, such as the file a line came from.
    """
    parsed = parse_landed(lines, allow_extra_fields, keys)
    readings = readings_of(parsed, keys)
    queries = []
    updater = None
    if "readings" in outputs:
        queries.append(start_file_sink(readings, layout.table("readings"), layout.checkpoint("readings"), trigger))
    if "rejects" in outputs:
        queries.append(start_file_sink(rejects_of(parsed, keys), layout.table("rejects"), layout.checkpoint("rejects"),
                                       trigger, partition_by=()))
    if "timeslots" in outputs:
        queries.append(start_file_sink(timeslots_of(readings), layout.table("timeslots"),
                                       layout.checkpoint("timeslots"), trigger))
    if "frequent" in outputs:
        updater = FrequentUpdater(layout.table("frequent_state"), frequent)
        queries.append(start_frequent_sink(readings, updater, layout.checkpoint("frequent"), trigger))
    return IngestJob(layout, queries, updater)


def read_output(spark: SparkSession, layout: IngestLayout, name: str, schema: str) -> DataFrame:
    """Read a file-sink table; a table not written yet reads as empty."""
    path = layout.table(name)
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
