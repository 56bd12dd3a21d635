"""Feed-topic streams: records straight to readings, and records to landing files.

A feed topic delivers ``(topic, partition, offset, value)`` records, the
columns Spark's Kafka source produces.  Records are parsed without a landing
step into the readings table (partitioned by event date) and a reject table;
or consumed into tagged lines landed as text files, one folder per type.
The checkpoint holds the consumed offsets, so a restart resumes after the
last committed micro-batch without loss or repeats.

``kafka_records`` opens the live feed (needs the Spark Kafka connector on
the classpath); any other stream with the same columns, such as a folder of
exported records, works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.functions.lines import keep_faulty, keep_valid, tag_topic_record, with_topic_reading
from moteflow.functions.timeparts import utc_day
from moteflow.operators.parse import READING_COLUMNS
from moteflow.streaming.ingest import DEFAULT_TRIGGER, with_trigger, start_file_sink

FEED_TOPICS = ("0", "1", "2", "3")


def kafka_records(spark: SparkSession, servers: str, topics=FEED_TOPICS) -> DataFrame:
    """Subscribe to the feed topics from the earliest offset."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load()
            .select("topic", "partition", "offset", "value"))


def publish_to_kafka(records: DataFrame, servers: str) -> None:
    """Write ``(topic, value)`` records to the feed topics (batch)."""
    (records.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def parsed_records(records: DataFrame) -> DataFrame:
    return with_topic_reading(records.select("topic", "partition", "offset", "value")).drop("value")


def record_readings(parsed: DataFrame) -> DataFrame:
    keys = ("topic", "partition", "offset")
    return (keep_valid(parsed, *keys).select(*keys, *READING_COLUMNS)
            .withColumn("day", utc_day(F.col("read_time"))))


def record_rejects(parsed: DataFrame) -> DataFrame:
    return keep_faulty(parsed, "topic", "partition", "offset")


def start_topic_ingest(records: DataFrame, readings_path: str, rejects_path: str, checkpoint_root: str,
                       trigger=DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Stream records into the readings and reject tables, each with its own checkpoint."""
    parsed = parsed_records(records)
    return [
        start_file_sink(record_readings(parsed), readings_path, f"{checkpoint_root}/readings", trigger),
        start_file_sink(record_rejects(parsed), rejects_path, f"{checkpoint_root}/rejects", trigger,
                        partition_by=()),
    ]


def landing_faults(records: DataFrame) -> DataFrame:
    """Feed records that give no landing line, untouched, with the reason: not UTF-8, or fewer than five pieces."""
    fault = F.when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("encoding")).otherwise(F.lit("fields"))
    return (records.where(F.col("topic").isin(*FEED_TOPICS) & tag_topic_record(F.col("topic"), F.col("value")).isNull())
            .select("topic", "partition", "offset", "value", fault.alias("reason")))


def start_landing(records: DataFrame, landing_path: str, faulty_path: str, checkpoint_root: str,
                  trigger=DEFAULT_TRIGGER, consumed_path: str | None = None) -> list[StreamingQuery]:
    """Land tagged lines as text files per sensor type; faulty records go to their own table.

    With ``consumed_path``, every consumed record is also written there with
    its offset and line (null when faulty).

    With a 30-second trigger each micro-batch rolls new files, like the
    landing consumers that roll a file every 30 seconds.
    """
    tagged = (records.where(F.col("topic").isin(*FEED_TOPICS))
              .select("topic", "partition", "offset",
                      tag_topic_record(F.col("topic"), F.col("value")).alias("line")))
    lines = tagged.where(F.col("line").isNotNull()).select(F.col("topic").alias("sensor_type"), "line")
    text = (lines.writeStream.format("text").partitionBy("sensor_type")
            .option("checkpointLocation", f"{checkpoint_root}/landing").option("path", landing_path))
    queries = [
        with_trigger(text, trigger).start(),
        start_file_sink(landing_faults(records), faulty_path, f"{checkpoint_root}/faulty", trigger, partition_by=()),
    ]
    if consumed_path:
        queries.append(start_file_sink(tagged, consumed_path, f"{checkpoint_root}/consumed", trigger, partition_by=()))
    return queries
