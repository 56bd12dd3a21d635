"""Order documents along a Hilbert curve and cut them into shards.

Metadata dimensions are quantised to equally filled bins; documents in
neighbouring bins of all dimensions lie close together on the curve.  Shards
are runs of that order, so each covers a narrow range of every dimension and
a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moteflow.llm.batches import held, read_table, small_side
from moteflow.operators.feed import number_in_order

BITS = 4


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``points`` (one row per dimension, ``bits`` bits each)."""
    x = [p.astype(np.int64) for p in points]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            high = x[i] >> b & 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= swap ^ np.where(high, low, 0)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for v in x:
            index = index << 1 | (v ^ flip) >> b & 1
    return index


def _bins(cells: DataFrame, dimension: str) -> DataFrame:
    """A bin for each value of ``dimension``, by the share of rows before the middle of its own."""
    values = cells.groupBy(dimension).agg(F.sum("_n").alias("_n"))
    order = Window.orderBy(F.asc_nulls_last(dimension))
    total = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    middle = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n") / 2
    return values.select(F.col(dimension).alias("_value"), F.floor(middle / total * (1 << BITS)).cast("int").alias(f"_bin_{dimension}"))


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int = 16) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: equal runs of the rows in curve order.

    Shards differ by at most one row; ``slot`` counts each shard's rows from
    0.  ``dimensions`` have few distinct values (class numbers beforehand);
    null is a value of its own, after the others.  ``ties`` orders rows of
    one cell and should tell them apart for reruns to agree.
    """
    cells = rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("_n"))
    cells = held(cells)
    placed = cells
    for d in dimensions:
        placed = placed.join(_bins(cells, d), F.col(d).eqNullSafe(F.col("_value"))).drop("_value")

    @F.arrow_udf("long")
    def curve(*bins: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.array([b.to_numpy(zero_copy_only=False) for b in bins])))

    placed = held(placed.select(*[F.col(d).alias(f"_{d}") for d in dimensions],
                                curve(*[f"_bin_{d}" for d in dimensions]).alias("curve")))
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in dimensions]
    found = rows.join(small_side(placed), same).drop(*[f"_{d}" for d in dimensions])
    total = sum(r["_n"] for r in cells.agg(F.sum("_n").alias("_n")).collect() if r["_n"])
    rank = F.col("_seq") - 1
    return (number_in_order(found, "curve", *ties, name="_seq").withColumn("_total", F.lit(total))
            .withColumn("shard", F.expr(f"int((_seq - 1) * {shards} div _total)"))
            .withColumn("slot", rank - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
            .drop("_seq", "_total"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal counts, near each other by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    rows = held(read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    rows = rows.withColumn("size_class", F.floor(F.log2("size") * 2).cast("int"))
    return hilbert_shards(rows, ["lang", "source", "size_class"], ["text_crc32", "size", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
