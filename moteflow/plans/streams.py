"""Stream jobs over the stored tables, run to completion.

Each job reads its input table as a file stream, runs the streaming queries
with an ``availableNow`` trigger (every file present is processed in
micro-batches, then the queries stop) into a fresh folder under the
session's checkpoint root, and returns the resulting table.  Deployed
continuously, the same functions in ``moteflow.streaming`` run with a
30-second processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.operators import places
from moteflow.operators.feed import consume_records
from moteflow.operators.parse import READING_COLUMNS
from moteflow.session import new_work_dir, path_exists, utc_session
from moteflow.sources import tables
from moteflow.sources.files import landing_stream
from moteflow.streaming import ledger, live, rolling, topics
from moteflow.streaming.ingest import (
    FrequentSettings,
    IngestLayout,
    parse_landed,
    read_output,
    readings_of,
    start_file_sink,
    start_ingest,
    start_stateful,
    with_trigger,
)

READINGS_SCHEMA = "read_time timestamp, sensor_id bigint, sensor_type int, measurement double, voltage double"
NOW = "available_now"


def landed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stream_table(spark, folder, tables.LANDED_LINES)


def run_ingest(spark: SparkSession, lines: DataFrame, outputs, allow_extra_fields: bool = False,
               frequent: FrequentSettings = FrequentSettings(), layout: IngestLayout | None = None,
               keys: tuple[str, ...] = ()):
    """Run the ingest streams over ``lines`` until the available input is consumed."""
    layout = layout or IngestLayout(new_work_dir(spark, "ingest"))
    job = start_ingest(lines, layout, outputs, NOW, allow_extra_fields, frequent, keys)
    job.await_all()
    return job


def _readings_table(spark: SparkSession, job) -> DataFrame:
    return read_output(spark, job.layout, "readings", READINGS_SCHEMA + ", day date").select(*READING_COLUMNS)


def _timeslots_table(spark: SparkSession, job) -> DataFrame:
    return (read_output(spark, job.layout, "timeslots", READINGS_SCHEMA + ", slot int, day date")
            .select(*READING_COLUMNS, "slot"))


def backend_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines streamed into the readings table (faulty lines to rejects)."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("readings", "rejects"))
    return _readings_table(spark, job)


def landing_folder_ingest(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Text files in the ``landing`` folder streamed into the readings table, each line with its file's name.

    Readings, rejects and progress are kept under ``out`` (by default a new
    folder under the checkpoint folder).  Run again with the same ``out``, it
    takes only the files that landed since.
    """
    utc_session(spark)
    layout = IngestLayout(out or new_work_dir(spark, "folder-ingest"))
    # Landed files are small and every task writes a file for each day it meets: few tasks keep the table's files few.
    lines = landing_stream(spark, landing).coalesce(spark.sparkContext.defaultParallelism)
    run_ingest(spark, lines, ("readings", "rejects"), layout=layout, keys=("file_name",))
    return read_output(spark, layout, "readings", f"file_name string, {READINGS_SCHEMA}, day date").select("file_name", *READING_COLUMNS)


def backend_slot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings with their slot, streamed into the timeslot table."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("timeslots",))
    return _timeslots_table(spark, job)


def backend_frequent_stream(spark: SparkSession, folder: str, k: float = 5) -> DataFrame:
    """Frequent rounded temperatures of every 1 h / 30 s window, kept incrementally."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("frequent",), frequent=FrequentSettings(k=k))
    return job.frequent.current(spark)


def backend_frequent_stream_per_batch(spark: SparkSession, folder: str, k: float = 5) -> DataFrame:
    """Frequent values with the literal per-pane counting, kept incrementally."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("frequent",),
                     frequent=FrequentSettings(k=k, per_batch=True))
    return job.frequent.current(spark)


def standalone_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines streamed into the statistics table, judging longer lines on their first six fields."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("readings", "rejects"), allow_extra_fields=True)
    return _readings_table(spark, job)


def standalone_slot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings with their slot, longer lines judged on their first six fields."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("timeslots",), allow_extra_fields=True)
    return _timeslots_table(spark, job)


def standalone_frequent_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent rounded temperatures with longer lines accepted and threshold factor 2."""
    utc_session(spark)
    job = run_ingest(spark, landed_stream(spark, folder), ("frequent",), allow_extra_fields=True,
                     frequent=FrequentSettings(k=2))
    return job.frequent.current(spark)


def _dims(spark: SparkSession, folder: str):
    return (places.placements(tables.mote_locations(spark, folder)),
            places.spaces(tables.space_registry(spark, folder)))


def stream_daily_stats_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Live daily statistics per municipality and sensor type."""
    utc_session(spark)
    root = new_work_dir(spark, "daily")
    readings = readings_of(parse_landed(landed_stream(spark, folder)))
    placed, space_dim = _dims(spark, folder)
    log = live.UpsertLog(f"{root}/daily_stats", ("day", "municipality", "sensor_type"))
    live.start_update_log(live.daily_stats(readings, placed, space_dim), log, f"{root}/checkpoint",
                          NOW).awaitTermination()
    return live.daily_stats_table(log, spark)


def stream_slot_means(spark: SparkSession, folder: str) -> DataFrame:
    """Live slot-of-day temperature means and labels per privacy class and municipality."""
    utc_session(spark)
    root = new_work_dir(spark, "slot-means")
    readings = readings_of(parse_landed(landed_stream(spark, folder)))
    placed, space_dim = _dims(spark, folder)
    log = live.UpsertLog(f"{root}/slot_means", ("privacy", "municipality", "slot"))
    live.start_update_log(live.slot_means(readings, placed, space_dim), log, f"{root}/checkpoint",
                          NOW).awaitTermination()
    return live.slot_means_table(log, spark)


def stream_frequent_watermarked(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Frequent values emitted once per closed window, behind a lateness bound."""
    utc_session(spark)
    root = new_work_dir(spark, "frequent-watermarked")
    readings = readings_of(parse_landed(landed_stream(spark, folder)))
    out = live.frequent_watermarked(readings, lateness)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/frequent"))
    start_stateful(with_trigger(writer, NOW), spark).awaitTermination()
    return _read_sink(spark, f"{root}/frequent", out.schema)


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_parse_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-topic records streamed straight into the readings table."""
    utc_session(spark)
    root = new_work_dir(spark, "topic-ingest")
    records = tables.stream_table(spark, folder, tables.TOPIC_FEED)
    for q in topics.start_topic_ingest(records, f"{root}/readings", f"{root}/rejects", f"{root}/checkpoints", NOW):
        q.awaitTermination()
    schema = ("topic string, partition int, offset bigint, " + READINGS_SCHEMA + ", day date")
    return _read_sink(spark, f"{root}/readings", schema).select(
        "topic", "partition", "offset", *READING_COLUMNS)


def topic_consume_land(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the feed topics into tagged text files per type; returns each record's line (null when faulty).

    The result is the table that the stream wrote beside the text files.
    Files, tables and consumed offsets go under ``out``, by default a
    new folder under the checkpoint folder.  Run again with the same ``out``,
    it lands only what was added since.
    """
    out = out or new_work_dir(spark, "landing")
    records = tables.stream_table(spark, folder, tables.TOPIC_FEED)
    for q in topics.start_landing(records, f"{out}/landing", f"{out}/faulty", f"{out}/checkpoints", NOW, f"{out}/consumed"):
        q.awaitTermination()
    return _read_sink(spark, f"{out}/consumed", consume_records(tables.topic_feed(spark, folder)).schema)


def faulty_topic_landing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The feed-topic records that landing leaves out, streamed into a table of their own under ``out``."""
    out = out or new_work_dir(spark, "landing-faults")
    faults = topics.landing_faults(tables.stream_table(spark, folder, tables.TOPIC_FEED))
    start_file_sink(faults, f"{out}/faulty", f"{out}/checkpoint", NOW, partition_by=()).awaitTermination()
    return _read_sink(spark, f"{out}/faulty", faults.schema)


def topic_landing_files(spark: SparkSession, folder: str, out: str | None = None, span: str = "30 seconds") -> DataFrame:
    """The landing files that the feed topics fill, each with ``span`` of arrivals, written under ``out``.

    Run again with the same ``out``, it goes on with the files that were still open.
    """
    utc_session(spark)
    out = out or new_work_dir(spark, "rolling")
    files = rolling.RollingFiles(f"{out}/files", span)
    rolling.start_rolling(tables.stream_table(spark, folder, tables.TOPIC_FEED), files, f"{out}/checkpoint", NOW).awaitTermination()
    return files.current(spark)


def live_sensor_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The newest reading of every sensor and type, kept current under ``out``; misdated readings are ignored."""
    utc_session(spark)
    out = out or new_work_dir(spark, "sensor-status")
    readings = readings_of(parse_landed(landed_stream(spark, folder), keys=("landed_at",)), ("landed_at",))
    log = live.UpsertLog(f"{out}/status", ("sensor_id", "sensor_type"))
    live.start_update_log(live.newest_readings(readings), log, f"{out}/checkpoint", NOW).awaitTermination()
    return live.sensor_status_table(log, spark)


def landing_file_ledger(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lines, readings, rejects and repeated lines of every landed file, kept under ``out``."""
    utc_session(spark)
    out = out or new_work_dir(spark, "ledger")
    files = ledger.FileLedger(f"{out}/ledger")
    ledger.start_ledger(landed_stream(spark, folder), files, f"{out}/checkpoint", NOW).awaitTermination()
    return files.current(spark)
