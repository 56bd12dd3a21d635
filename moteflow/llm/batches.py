"""Apply functions of whole texts to DataFrames in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moteflow.llm.words import text_groups
from moteflow.session import checkpoint_root, delete_made, new_work_dir

# Tables of at most this many narrow rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def add_from_text(df: DataFrame, text: str, fields: str, convert: Callable[..., list], also: tuple = ()) -> DataFrame:
    """Add the columns ``fields`` (as a schema text) that ``convert`` makes of column ``text``.

    ``convert`` gets about half a megabyte of texts (or one longer text) at a
    time, nulls as empty texts, so a task's memory follows its longest text;
    the columns named in ``also`` come as further arrays.  Columns of ``df``
    with the names of new ones are replaced.
    """
    new = StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]
    source = df.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{text}`").cast("string").alias("_source_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_groups(batch.column(len(names))):
                rest = batch.slice(row, len(part)).columns[:-1]
                added = convert(part, *[rest[names.index(a)] for a in also])
                yield pa.RecordBatch.from_arrays([*rest, *added], [*names, *new.names])

    return source.mapInArrow(run, StructType([*kept, *new.fields]))


def held(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _write(df: DataFrame, path: str) -> None:
    """Add ``df`` to the table at ``path``, compressed; its shuffle files go as soon as it is written."""
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.mode("append").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed and written once to the shared work folder."""
    path = new_work_dir(df.sparkSession, "stored")
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables of one job, in a new folder; each can be deleted as soon as nothing reads it any more."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, new_work_dir(spark, label)

    def write(self, name: str, *parts: DataFrame) -> DataFrame:
        """One table of all ``parts``, computed one after the other, so that only one has shuffle files at a time."""
        for part in parts:
            _write(part, f"{self.folder}/{name}")
        return self.spark.read.schema(parts[0].schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            delete_made(self.spark, f"{self.folder}/{name}")


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A held table as the small side of a join: broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rows_from_text(df: DataFrame, key: str, text: str, schema: str, convert: Callable[[pa.Array], tuple],
                   chosen: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """Any number of rows for each text: ``key`` and the columns of ``schema``.

    ``convert`` gets texts as in :func:`add_from_text` and returns the text
    that each row comes from, then one array for each column.  ``chosen`` tells
    by their keys which texts to take, by default all.
    """
    new = StructType.fromDDL(schema)
    source = df.select(F.col(key), F.col(text).cast("string").alias("_source_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chosen:
                batch = batch.filter(chosen(batch.column(0)))
            for row, part in text_groups(batch.column(1)):
                owner, *columns = convert(part)
                keys = batch.column(0).slice(row, len(part)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([keys, *columns], [key, *new.names])

    return source.mapInArrow(run, StructType([source.schema[key], *new.fields]))
