"""The whole route of a reading, from the raw feed file to the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.operators import feed, parse, places, stats
from moteflow.operators.readings import latest_time
from moteflow.plans.streams import NOW, landing_folder_ingest
from moteflow.session import new_work_dir, utc_session
from moteflow.sources import files, sinks, tables
from moteflow.streaming.topics import start_landing


def raw_file_to_report(spark: SparkSession, raw_file: str, folder: str, out: str | None = None, period_days: int = 7) -> DataFrame:
    """Statistics per sensor type and municipality of the readings in one raw feed file.

    ``folder`` holds the location and registry tables.  Every stage leaves its
    output under ``out`` (by default a new folder under the checkpoint
    folder): ``rejects`` (faulty lines with a reason), ``sorted`` (the cleaned
    feed in event-time order), ``topics`` (records per type), ``landing``
    (tagged lines) and ``ingest`` (the readings table).  Every line of the file
    ends as one reading or one reject.
    """
    utc_session(spark)
    out = out or new_work_dir(spark, "route")
    raw = files.raw_lines(spark, raw_file)
    parse.raw_rejects(raw).write.parquet(f"{out}/rejects")
    cleaned = feed.sort_clean(raw)
    sinks.write_sorted_lines(cleaned, f"{out}/sorted")
    sinks.write_topic_records(feed.publish_records(cleaned), f"{out}/topics")

    records = spark.readStream.schema("seq bigint, value binary, topic string").parquet(f"{out}/topics").select(
        "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "value")
    for query in start_landing(records, f"{out}/landing", f"{out}/faulty", f"{out}/checkpoints", NOW):
        query.awaitTermination()
    readings = landing_folder_ingest(spark, f"{out}/landing", f"{out}/ingest")
    placed = places.placements(tables.mote_locations(spark, folder))
    space_dim = places.spaces(tables.space_registry(spark, folder))
    return stats.stats_by_type(readings, placed, space_dim, latest_time(readings), period_days).select(
        "sensor_type", "municipality", "n", "min_value", "max_value", "mean_value")
