"""Writers for the feed and dimension outputs."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.session import path_uri


def write_sorted_lines(cleaned: DataFrame, path: str) -> None:
    """Write kept feed lines, as ``sort_clean`` gives them, as text in ``seq`` order.

    Their partitions are in order already and are written as they are, so the
    part files, taken in name order, hold the feed in order; concatenated they
    are the replay source.  No single task writes the whole feed.
    """
    cleaned.select("line").write.mode("overwrite").text(path)


def write_text_files(lines: DataFrame, folder: str, *order: str) -> None:
    """Write a text file for each ``path`` under ``folder``, with every ``line`` of that path by ``order``.

    Meant for very many small files, for which Spark's own writer needs a
    folder, a checksum and a rename by the driver each.  A task has one file
    open at a time.  A file gets its name when it is whole and replaces an
    earlier one, so tasks can run again.
    """
    spark = lines.sparkSession
    root = path_uri(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(root)
        path = part = file = None
        n_files = 0
        try:
            for batch in batches:
                for found, rows in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), itemgetter(0)):
                    if found != path:
                        if file:
                            file.close()
                            store.move(part, f"{top}/{path}")
                        place = posixpath.dirname(f"{top}/{found}")
                        store.create_dir(place)
                        path, part, n_files = found, f"{place}/.{uuid.uuid4().hex}", n_files + 1
                        file = store.open_output_stream(part)
                    file.write("".join(f"{line or ''}\n" for _, line in rows).encode())
            if file:
                file.close()
                store.move(part, f"{top}/{path}")
        finally:
            if file and not file.closed:
                file.close()
        yield pa.RecordBatch.from_pydict({"n_files": pa.array([n_files], pa.int64())})

    # A fixed number of partitions: by their bytes alone, many small files would end up in a few tasks.
    (lines.where("path IS NOT NULL").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
     .sortWithinPartitions("path", *order).select("path", "line").mapInArrow(write, "n_files long").count())


def write_topic_records(records: DataFrame, path: str) -> None:
    """Write feed-topic records to one folder per topic, each in ``seq`` order.

    Within a topic, records are range-partitioned and sorted on ``seq``, so
    reading a topic's part files in name order replays it in order.
    """
    (records.repartitionByRange("topic", "seq").sortWithinPartitions("topic", "seq")
     .write.mode("overwrite").partitionBy("topic").parquet(path))


def write_listing(listing: DataFrame, path: str) -> None:
    """Export the space listing as space-separated text lines.

    Fields: space id, sensor, x, y, municipality, privacy; unknown values
    are written as empty fields.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                             for c in ("space_id", "sensor_id", "x", "y", "municipality", "privacy")])
    listing.select(text.alias("value")).write.mode("overwrite").text(path)


def write_dimensions(placed: DataFrame, space_dim: DataFrame, folder: str) -> None:
    """Replace the sensor and space dimension tables in ``folder``."""
    placed.write.mode("overwrite").parquet(f"{folder}/sensors")
    space_dim.write.mode("overwrite").parquet(f"{folder}/spaces")


def start_preview(stream: DataFrame, rows: int = 10, trigger: str = "30 seconds") -> StreamingQuery:
    """Print the first rows of every micro-batch to the driver's console."""
    return (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .trigger(processingTime=trigger).start())
