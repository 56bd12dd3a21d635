"""Landing files rolled by arrival time, from the live records of the feed topics.

Each topic partition fills one landing file at a time.  A file takes the
records that arrive within a span of its first one; the next record opens the
next file.  Borders depend on the records alone, so micro-batches, stops and
restarts don't move them.

Every micro-batch takes up the files that were open after the one before it,
and stores its lines, each with its file, under its batch id.  A micro-batch
that runs again replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.functions.lines import tag_topic_record
from moteflow.functions.timeparts import MICROS_PER_SECOND, seconds
from moteflow.session import child_names
from moteflow.sources.sinks import write_text_files
from moteflow.streaming.ingest import DEFAULT_TRIGGER, with_trigger
from moteflow.streaming.topics import FEED_TOPICS

SOURCE = ("topic", "partition")
LINES_SCHEMA = ("topic string, partition int, offset bigint, append_time timestamp, line string, "
                "file_no bigint, opened_at timestamp, open boolean")
FILES_SCHEMA = "topic string, partition int, file_no bigint, opened_at timestamp, first_offset bigint, last_offset bigint, n_lines bigint"
# Offsets that are given their file together.
BLOCK = 10_000


def _openings(span: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The files of each topic partition, whose arrival times come in the order of their first offsets.

    Only the latest arrival so far can open a file, so the next one is where
    the running maximum first passes the open file's span.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for source, rows in batch.groupby(list(SOURCE), sort=False):
                times, offsets = rows["t_us"].to_numpy(), rows["first"].to_numpy()
                if current is None or current[:2] != source:
                    if current:
                        done.append((*current, True))
                    number = rows["file_no"].iloc[0]
                    current = (*source, 0 if pd.isna(number) else int(number), int(times[0]), int(offsets[0]), 0)
                latest = np.maximum.accumulate(times)
                while (at := np.searchsorted(latest, current[3] + span, "right")) < len(times):
                    done.append((*current[:5], int(offsets[at]), False))
                    current = (*source, current[2] + 1, int(times[at]), int(offsets[at]), 0)
                current = (*current[:5], max(current[5], int(rows["last"].max())))
            yield _files(done)
        if current:
            yield _files([(*current, True)])
    return scan


def _files(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[*SOURCE, "file_no", "opened_us", "first", "until", "open"])


def with_files(records: DataFrame, span: str = "30 seconds") -> DataFrame:
    """Give each record its landing file: ``file_no``, ``opened_at`` and whether the file is still ``open``.

    ``records`` have a topic, partition, offset, append_time and line, and the
    ``file_no`` they already have, if any.  Repeated offsets are in the order
    of their arrival.  One task follows the distinct arrival times of a topic
    partition, as a stream of numbers; lines are labelled in blocks of offsets.
    """
    times = (records.groupBy(*SOURCE, F.unix_micros("append_time").alias("t_us"))
             .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.min("file_no").alias("file_no")))
    files = (times.repartition(*SOURCE).sortWithinPartitions(*SOURCE, "first", "t_us")
             .mapInPandas(_openings(seconds(span) * MICROS_PER_SECOND),
                          "topic string, partition int, file_no bigint, opened_us bigint, first bigint, until bigint, open boolean"))
    block = F.floor(F.col("offset") / BLOCK)
    opened = F.timestamp_micros("opened_us")
    # A file is named once in each block it reaches: where it opens, or before all records of a later block.
    starts = files.select("*", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("until") / BLOCK))).alias("block"))
    opens_here = F.col("block") == F.floor(F.col("first") / BLOCK)
    starts = starts.select(*SOURCE, "block", F.when(opens_here, F.col("first")).alias("offset"), F.when(opens_here, opened).alias("append_time"),
                           F.struct("file_no", opened.alias("opened_at"), "open").alias("file"))
    rows = records.drop("file_no").withColumn("block", block).withColumn("is_record", F.lit(True))
    order = Window.partitionBy(*SOURCE, "block").orderBy("offset", "append_time", F.col("is_record").asc_nulls_first())
    return (rows.unionByName(starts, allowMissingColumns=True)
            .withColumn("file", F.last("file", ignorenulls=True).over(order)).where("is_record")
            .select(*SOURCE, "offset", "append_time", "line", "file.*"))


class RollingFiles:
    """``foreachBatch`` function that lands feed records (with ``append_time``) in files of one span each.

    ``landing`` under ``path`` holds one text file for each landing file, its
    lines in offset order.  Those under ``open=true`` can still grow: the next
    micro-batch writes them again, so only the last one's count.  Records that
    give no line are left out.  The records of a topic partition must arrive in
    offset order from one micro-batch to the next, as topics deliver them.
    """

    def __init__(self, path: str, span: str = "30 seconds"):
        self.path, self.span = path, span

    def _last_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        ids = [int(name.partition("=")[2]) for name in child_names(spark, f"{self.path}/lines") if name.startswith("batch_id=")]
        return max((i for i in ids if before is None or i < before), default=None)

    def _lines(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(LINES_SCHEMA).parquet(f"{self.path}/lines/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = (batch.where(F.col("topic").isin(*FEED_TOPICS))
                   .select(*SOURCE, "offset", "append_time", tag_topic_record(F.col("topic"), F.col("value")).alias("line"))
                   .where(F.col("line").isNotNull()).withColumn("file_no", F.lit(None).cast("bigint")))
        last = self._last_batch(spark, batch_id)
        if last is not None:
            records = records.unionByName(self._lines(spark, last).where("open").select(records.columns))
        with_files(records, self.span).write.mode("overwrite").parquet(f"{self.path}/lines/batch_id={batch_id}")
        folders = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("open", *SOURCE, "file_no")]
        write_text_files(self._lines(spark, batch_id).withColumn("path", F.concat_ws("/", *folders, F.lit("part-0.txt"))),
                         f"{self.path}/landing/batch_id={batch_id}", "offset", "append_time")

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per landing file, those still open included."""
        last = self._last_batch(spark)
        if last is None:
            return spark.createDataFrame([], FILES_SCHEMA)
        lines = spark.read.schema(f"{LINES_SCHEMA}, batch_id bigint").parquet(f"{self.path}/lines")
        return (lines.where(~F.col("open") | (F.col("batch_id") == last)).groupBy(*SOURCE, "file_no", "opened_at")
                .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("n_lines")))


def start_rolling(records: DataFrame, files: RollingFiles, checkpoint: str, trigger=DEFAULT_TRIGGER) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(files).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
