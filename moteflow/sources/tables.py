"""Readers for the stored tables, one Parquet dataset per name in a folder.

Each reader returns the table lazily with its columns as stored; callers
select what they need so that column pruning and predicate pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moteflow.session import is_directory

RAW_FEED = "raw_feed"
TOPIC_FEED = "topic_feed"
LANDED_LINES = "landed_lines"
STORED_READINGS = "stored_readings"
MOTE_LOCATIONS = "mote_locations"
SPACE_REGISTRY = "space_registry"
FREQ_SNAPSHOTS = "freq_snapshots"

TABLES = (RAW_FEED, TOPIC_FEED, LANDED_LINES, STORED_READINGS, MOTE_LOCATIONS,
          SPACE_REGISTRY, FREQ_SNAPSHOTS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_FEED)


def topic_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_FEED)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDED_LINES)


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_READINGS)


def mote_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MOTE_LOCATIONS)


def space_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SPACE_REGISTRY)


def freq_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FREQ_SNAPSHOTS)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream.

    A table stored as a folder of part files is streamed from that folder;
    a table stored as one file is streamed from its parent folder, taking
    only files of that name.  New files arrive in later micro-batches.  The
    schema is taken from the files present now, as a file stream needs it
    up front.
    """
    path = table_path(folder, name)
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
