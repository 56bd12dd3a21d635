"""Feed jobs: parse and reject lines and records, clean, route, replay, land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moteflow.operators import feed, parse
from moteflow.session import new_work_dir, utc_session
from moteflow.sources import sinks, tables


def parse_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return parse.raw_readings(tables.raw_feed(spark, folder))


def reject_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse.raw_rejects(tables.raw_feed(spark, folder))


def parse_tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return parse.tagged_readings(tables.landed_lines(spark, folder))


def reject_tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse.tagged_rejects(tables.landed_lines(spark, folder))


def parse_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return parse.topic_readings(tables.topic_feed(spark, folder))


def topic_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return parse.topic_rejects(tables.topic_feed(spark, folder))


def feed_sort_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the kept raw lines as text in event-time order; returns them with their position ``seq``.

    The files go to ``out``, or to a new folder under the checkpoint folder.
    """
    utc_session(spark)
    cleaned = feed.sort_clean(tables.raw_feed(spark, folder))
    sinks.write_sorted_lines(cleaned, out or new_work_dir(spark, "sorted-feed"))
    return cleaned.select("line_no", "line", "read_time", "seq")


def feed_publish_topics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cleaned feed's records to one folder per topic, in seq order; returns them.

    The files go to ``out``, or to a new folder under the checkpoint folder.
    """
    records = feed.publish_records(feed.sort_clean(tables.raw_feed(spark, folder)))
    sinks.write_topic_records(records, out or new_work_dir(spark, "topics"))
    return records


def feed_replay_batches(spark: SparkSession, folder: str, span="30 seconds") -> DataFrame:
    """Anchored replay batch of every kept line."""
    utc_session(spark)
    return feed.replay_batches(parse.raw_readings(tables.raw_feed(spark, folder)), span)
