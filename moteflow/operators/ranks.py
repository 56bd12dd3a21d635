"""Exact order statistics of groups of any size.

A median or percentile needs its group in order, and a group can hold most of
a table.  Rows are first reduced to their distinct values with counts.  These
are range-partitioned by group and value, so a large group is spread over many
partitions, and the counts of the partitions tell which of them holds a wanted
rank.  Only those are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moteflow.session import checkpoint_root


def order_statistics(df: DataFrame, group: tuple[str, ...], value: str, percents: dict[str, int]) -> DataFrame:
    """One row per group: its columns, ``n``, and for each name in ``percents`` a value of the group.

    That value is the smallest that at least so many of every 100 rows do not
    exceed: 50 gives the median (of an even count the lower middle value, never
    an average), 100 the maximum.  Rows in which ``value`` or a group column is
    null do not count.
    """
    counts = df.groupBy(*group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).na.drop()
    checkpoint_root(df.sparkSession)
    # Written once: both passes below must see the same partitions.
    spread = counts.repartitionByRange(*group, "_value").withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row for each partition that a group reaches.
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (spread.groupBy(*group, "_part").agg(F.sum("_n").alias("_rows"))
             .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).withColumn("n", F.sum("_rows").over(whole)))
    ranks = {name: F.expr(f"(n * {percent} + 99) div 100") for name, percent in percents.items()}
    holds = F.lit(False)
    for rank in ranks.values():
        holds |= (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_rows"))
    upto = F.sum("_n").over(Window.partitionBy(*group, "_part").orderBy("_value")) + F.col("_before")
    ordered = spread.join(parts.where(holds).drop("_rows"), [*group, "_part"]).withColumn("_upto", upto)
    return ordered.groupBy(*group).agg(F.first("n").alias("n"), *[
        F.min(F.when(F.col("_upto") >= rank, F.col("_value"))).alias(name) for name, rank in ranks.items()])
