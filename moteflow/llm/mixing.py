"""Mix text sources to target weights.

Each source's documents are dealt into blocks, and its target becomes an exact
quota of words: whole passes over the source, then a part of one more pass, in
a permuted order of its blocks.  A splitting tree shares the blocks among the
output shards: at every node a random half of its blocks goes left, so the
number from each source follows the multivariate hypergeometric distribution
and every shard gets its fair mix while quotas stay exact.  Inside a shard,
``place`` gives a shuffled order.

All draws are hashes of the seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moteflow.llm.batches import held, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# Blocks of each source; the plan has at most so many rows for a source.
BLOCKS = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from its row in ``sizes`` (``source``, ``source_size``).

    Sources by name (null last) weigh ``weights`` in turn and share ``share``
    times all words.  None gets over ``most`` times its size; the rest share
    the excess by weight.  That gives every source below its limit the same
    number of words per unit of weight: the highest level that any cut of the
    sources, ordered by their limit per weight, leaves to those above it.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.lit(share) * F.sum("source_size").over(everything)
            - F.lit(most) * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    return (sizes.withColumn("weight", weight)
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least(F.lit(most) * F.col("source_size"),
                                          F.max("level").over(everything) * F.col("weight")))
            .drop("level", "weight"))


def _split(units: DataFrame, shards: int, seed: int) -> DataFrame:
    """Share units among ``shards`` by a binary tree; each node draws its left half without replacement."""
    units = units.withColumn("_low", F.lit(0)).withColumn("_high", F.lit(shards))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("_low")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "_block", "pass"), "_block", "pass"))
        middle = F.expr("(_low + _high) div 2")
        goes_left = drawn <= F.round(F.count(F.lit(1)).over(node) * (middle - F.col("_low")) / (F.col("_high") - F.col("_low")))
        leaf = F.col("_high") - F.col("_low") == 1
        units = (units.withColumn("_left", goes_left | leaf).withColumn("_middle", F.when(leaf, F.col("_high")).otherwise(middle))
                 .withColumn("_high", F.when(F.col("_left"), F.col("_middle")).otherwise(F.col("_high")))
                 .withColumn("_low", F.when(F.col("_left"), F.col("_low")).otherwise(F.col("_middle"))))
    return units.withColumnRenamed("_low", "shard").drop("_high", "_left", "_middle")


def _plan(blocks: DataFrame, shards: int, seed: int, rules: dict) -> DataFrame:
    """What each block gives: its source's figures and an array of passes, quotas and shards.

    The table has one row for each block, so one task can order it.
    """
    blocks = blocks.repartition(1)
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), **rules)
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "_block"), "_block")
    before = F.coalesce(F.sum("_words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("_quota div source_size")).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("_words"), F.col("_quota") - F.col("_whole") * F.col("source_size") - F.col("_before")))
    passes = F.filter(F.transform(F.sequence(F.lit(0), F.col("_whole").cast("int")), lambda p: F.struct(
        p.alias("pass"), F.when(p < F.col("_whole"), F.col("_words")).otherwise(part).alias("quota"))), lambda c: c["quota"] > 0)
    planned = (blocks.withColumn("_before", before)
               .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
               .withColumn("_quota", quota).withColumn("_whole", whole)
               .select("_block", "source_size", "target", passes.alias("_passes")).repartition(1))
    drawn = _split(planned.select("_block", F.inline("_passes")), shards, seed)
    shares = drawn.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct("pass", "quota", "shard"))).alias("_shares"))
    return planned.drop("_passes").join(shares, "_block", "left")


def mix_sources(docs: DataFrame, size: str = "size", key: str = "doc_id", shards: int = 16, seed: int = 11,
                **rules) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: what the mix takes of each row.

    ``copies`` lists ``pass``, ``words`` (all of the row's), ``shard`` and
    ``place``; it is empty for rows not taken and for rows without words.  The
    last row that a source's quota reaches is taken or left, whichever comes
    nearer to the target.  A null source is a source
    of its own.  ``rules`` go to :func:`source_targets`.  ``docs`` is read
    twice, so hold it if it is dear to compute.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    dealt = docs.withColumn("_order", order).withColumn("_block", F.concat_ws(
        "/", F.pmod(F.xxhash64("_order"), F.lit(BLOCKS)), F.when(F.col("source").isNotNull(), F.concat(F.lit("="), "source"))))
    plan = _plan(dealt.groupBy("source", "_block").agg(F.sum(size).alias("_words")), shards, seed, rules)
    ahead = Window.partitionBy("_block").orderBy("_order", key, size).rowsBetween(Window.unboundedPreceding, -1)
    copies = F.transform("_shares", lambda c: F.struct(
        c["pass"].alias("pass"),
        F.when(2 * (c["quota"] - F.col("_ahead")) >= F.col(size), F.col(size)).otherwise(0).cast("long").alias("words"),
        c["shard"].alias("shard"), F.xxhash64(F.lit(seed + 1), "_order", c["pass"]).alias("place")))
    return (dealt.withColumn("_ahead", F.coalesce(F.sum(size).over(ahead), F.lit(0)))
            .join(plan, "_block")
            .withColumn("copies", F.coalesce(F.filter(copies, lambda c: c["words"] > 0), F.array()))
            .drop("_order", "_block", "_ahead", "_shares"))


def mixed_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: a whole row of ``docs`` for each copy taken, in shuffled order within each shard.

    Adds ``shard``, unless ``docs`` has a column of that name, which then
    stays.  Write the result with ``partitionBy("shard")`` to get the shards,
    each as files in order.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "source", F.col(key).alias("_key"),
                       word_count(F.col(text)).alias("_size"))
    copies = mix_sources(rows, "_size", "_key", **options).select("_row", F.inline("copies"))
    ordered = copies.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
    return ordered.select("_row.*", *([] if "shard" in docs.columns else ["shard"]))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes of each, with its source's size and target."""
    sized = held(read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
        F.transform("copies", lambda c: c["shard"]).alias("shards"))
