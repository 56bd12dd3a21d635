"""Preparing and replaying the sensor feed.

The raw feed arrives unsorted and faulty.  It is cleaned and numbered in
event-time order, routed to one feed topic per sensor type, cut into the
anchored batches the replayer sends, and consumed back from the topics into
tagged landing lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moteflow.functions.lines import keep_valid, strip_blanks, tag_topic_record
from moteflow.functions.timeparts import MICROS_PER_SECOND, seconds
from moteflow.operators.parse import parse_raw
from moteflow.session import checkpoint_root


def number_in_order(df: DataFrame, *order: str, name: str = "seq") -> DataFrame:
    """Add a 1-based global position in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, each partition's row count is
    taken (one small row per partition), and a running sum over those counts
    gives every partition its starting offset.  The sorted, tagged rows are
    checkpointed first so that both passes see the same partitions.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over a handful of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + within + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def sort_clean(raw: DataFrame) -> DataFrame:
    """Kept raw lines, trimmed, with ``read_time`` and their position ``seq``.

    ``seq`` orders by read time, then ``line_no``; repeated lines stay, each
    under its own line number.
    """
    kept = (keep_valid(parse_raw(raw), "line_no", "line")
            .select("line_no", strip_blanks(F.col("line")).alias("line"), "read_time", "sensor_type"))
    return number_in_order(kept, "read_time", "line_no")


def publish_records(cleaned: DataFrame) -> DataFrame:
    """Route each cleaned line to the topic of its sensor type."""
    return cleaned.select("line_no", "seq", F.col("sensor_type").cast("string").alias("topic"),
                          F.encode(F.col("line"), "UTF-8").alias("value"))


def consume_records(records: DataFrame) -> DataFrame:
    """Consume feed-topic records into tagged landing lines (null when faulty)."""
    return (records.where(F.col("topic").isin("0", "1", "2", "3"))
            .select("topic", "partition", "offset",
                    tag_topic_record(F.col("topic"), F.col("value")).alias("line")))


# Lines are looked at in blocks of so many spans.
BLOCK_SPANS = 120


def last_anchors(times: np.ndarray, first: np.ndarray, span: int) -> np.ndarray:
    """The last anchor in ``times`` of the chain that starts at each position of ``first``."""
    at = first
    while True:
        ahead = np.searchsorted(times, times[at] + span, "right")
        if (ahead == len(times)).all():
            return times[at]
        at = np.where(ahead < len(times), ahead, at)


def _block_ends(block_us: int, span: int):
    """For one block's times: where each possible first anchor leads.

    The batch that is open when a block starts ends within one span of that
    start, so only the times in that span and the next one can be the first
    anchor.  Of neighbours that lead to the same last anchor the latest stays.
    """
    def ends(block: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(block["t_us"].to_numpy())
        start = times[0] - times[0] % block_us
        first = np.arange(min(len(times), np.searchsorted(times, start + span, "right") + 1))
        last = last_anchors(times, first, span)
        stays = np.append(last[1:] != last[:-1], True)
        return pd.DataFrame({"block_us": [start], "first": [times[first[stays]]], "last": [last[stays]]})
    return ends


def _open_anchors(span: int):
    """For blocks in order: the anchor of the batch that is open when each starts."""
    def scan(batches):
        anchor = None
        for pdf in batches:
            opened = []
            for first, last in zip(pdf["first"], pdf["last"]):
                opened.append(anchor)
                at = 0 if anchor is None else np.searchsorted(first, anchor + span, "right")
                if at < len(first):
                    anchor = int(last[at])
            yield pd.DataFrame({"block_us": pdf["block_us"], "open_us": pd.array(opened, "Int64")})
    return scan


def _starts(span: int):
    """The batch start of each of one block's times, given the batch open before it."""
    def label(block: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(block["t_us"].to_numpy())
        opened = block["open_us"].iloc[0]
        starts = np.empty_like(times)
        at = 0
        if not pd.isna(opened):
            at = np.searchsorted(times, int(opened) + span, "right")
            starts[:at] = int(opened)
        while at < len(times):
            stop = np.searchsorted(times, times[at] + span, "right")
            starts[at:stop] = times[at]
            at = stop
        return pd.DataFrame({"t_us": times, "start_us": starts})
    return label


def replay_batches(cleaned: DataFrame, span="30 seconds") -> DataFrame:
    """Anchored replay batches of the kept feed lines (``line_no``, ``read_time``), in any order.

    The first line anchors a batch, which takes every following line up to
    and including anchor + span; the first line past that anchors the next.

    That chain is cut into blocks of time.  Each block finds on its own where
    every possible first anchor leads; one ordered pass over these short
    summaries tells which batch is open at each block's start, and then all
    blocks label their times at once.  Only distinct times are grouped, so a
    block's size is bounded by the clock's resolution, however many lines
    share a time.  Batch numbers are the anchors' positions in time order.
    """
    span_us = seconds(span) * MICROS_PER_SECOND
    block_us = span_us * BLOCK_SPANS
    checkpoint_root(cleaned.sparkSession)
    # Two numbers a line, kept so that the lines are parsed only once.
    lines = cleaned.select("line_no", F.unix_micros("read_time").alias("t_us")).checkpoint()
    times = (lines.select("t_us").distinct()
             .withColumn("block_us", F.col("t_us") - F.pmod(F.col("t_us"), F.lit(block_us))).checkpoint())
    ends = times.groupBy("block_us").applyInPandas(
        _block_ends(block_us, span_us), "block_us long, first array<long>, last array<long>")
    opened = (ends.repartition(1).sortWithinPartitions("block_us")
              .mapInPandas(_open_anchors(span_us), "block_us long, open_us long"))
    starts = (times.join(opened, "block_us").groupBy("block_us")
              .applyInPandas(_starts(span_us), "t_us long, start_us long").checkpoint())
    anchors = number_in_order(starts.select("start_us").distinct(), "start_us", name="batch_no")
    return (lines.join(starts.join(anchors, "start_us"), "t_us")
            .select("line_no", "batch_no", F.timestamp_micros("start_us").alias("batch_start")))
