"""Group near-duplicate documents by HyperMinHash.

A text's words become a set of shingles.  Every bucket of a sketch hashes all
shingles in its own way and keeps the least value in 16 bits: its number of
leading zeros and ten bits of mantissa.  Buckets are banded; texts that agree
in a band are candidates, their similarity is estimated from all buckets
(less the agreement that chance gives), and only then are the full sets compared.

Texts with equal sets are one node.  In each band every node is first compared
with one pivot only, the node that shares most bands with others.  Nodes that
remain in another component than most of their band may still have links: they
are looked up by their rarest shingles, one of which any match must share.  So
groups of copies never expand into all pairs, and no link among candidates is missing.

With 24 bands of 4 buckets, two texts that are just 80 % similar share no band
in 3 of a million cases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from moteflow.llm.batches import add_from_text, held, read_table, small_side
from moteflow.llm.links import components
from moteflow.llm.words import mix, shared, shingle_sets, split_words, word_hashes
from moteflow.session import new_work_dir

BANDS, ROWS = 24, 4
PERCENT = 80
# Two unrelated buckets agree if their zeros do (one in three) and ten more bits do.
CHANCE = 1 / 3 / (1 << 10)
# Estimates that lie this far below the threshold (six standard deviations) are not checked on full sets.
MARGIN = 0.25
_TIMES = np.random.default_rng(3).integers(1, 1 << 63, BANDS * ROWS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_PLUS = np.random.default_rng(4).integers(1, 1 << 63, BANDS * ROWS, np.uint64)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit buckets of a set of 64-bit shingles."""
    least = np.full(len(_TIMES), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        hashed = (shingles[at:at + 2048] ^ _PLUS) * _TIMES
        np.minimum(least, hashed.min(axis=1), out=least)
    # A float's exponent counts the leading zeros, and its first ten bits are the mantissa.
    value = np.maximum(least >> np.uint64(1), np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((value >> np.uint64(42)) - np.uint64(1023 << 10)).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two sketches, less what collisions add."""
    return (np.count_nonzero(a == b) / len(a) - CHANCE) / (1 - CHANCE)


def _sets(texts: pa.Array, length: int):
    words = split_words(texts)
    return shingle_sets(word_hashes(words, lower=True), words.first, length)


def with_sketch(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """Add the shingle set's size, two hashes of the whole set, its sketch and its band keys."""
    names = np.arange(BANDS, dtype=np.uint64)

    def convert(texts: pa.Array) -> list[pa.Array]:
        sizes, first, second, sketches, bands = [], [], [], [], []
        for found in _sets(texts, length):
            buckets = registers(found)
            sizes.append(len(found))
            first.append(mix(found, 1).sum(dtype=np.uint64))
            second.append(mix(found, 2).sum(dtype=np.uint64))
            sketches.append(buckets.tobytes())
            bands.append(mix(buckets.view(np.uint64) ^ mix(names, 5)))
        keys = pa.array(np.concatenate(bands).view(np.int64))
        return [pa.array(sizes, pa.int64()), *[pa.array(np.array(s, np.uint64).view(np.int64)) for s in (first, second)],
                pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, keys)]

    return add_from_text(docs, text, "n_shingles bigint, set_a bigint, set_b bigint, sketch binary, bands array<bigint>", convert)


@F.arrow_udf(BooleanType())
def _likely(a: pa.Array, b: pa.Array) -> pa.Array:
    least = PERCENT / 100 - MARGIN
    return pa.array([similarity(np.frombuffer(x.as_buffer(), np.uint16), np.frombuffer(y.as_buffer(), np.uint16)) >= least
                     for x, y in zip(a, b)], pa.bool_())


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        common = shared(x, y)
        out.append(100 * common >= PERCENT * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, values: DataFrame, column: str, test) -> DataFrame:
    """Pairs ``a``, ``b`` whose ``column`` of ``values`` (by ``node``) passes ``test``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"_{side}")), side)
    return pairs.where(test("_a", "_b")).select("a", "b")


@F.arrow_udf(ArrayType(LongType()))
def _unpacked(sets: pa.Array) -> pa.Array:
    values = [np.frombuffer(s.as_buffer(), np.int64) for s in sets]
    edges = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(edges, np.concatenate(values))


def _by_rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of an ``apart`` node and one of another component that can be alike.

    With each set ordered from its rarest shingle on, sets that are alike share
    one of their first fifth (and one more).  A node whose first fifth nobody
    else has is thereby known to have no link.
    """
    shingles = held(nodes.join(sets, "node").select("node", "component", "apart", (F.octet_length("shingles") / 8).cast("int").alias("size"),
                                                    F.explode(_unpacked("shingles")).alias("shingle")))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"))
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("_n", "shingle"))
    prefix = held(shingles.join(counts, "shingle").withColumn("_place", rarest)
                  .where(F.expr(f"_place <= size - ceil(size * {PERCENT} / 100) + 1 AND _n > 1")))
    others = prefix.select("shingle", F.col("node").alias("b"), F.col("component").alias("_other"),
                           F.col("size").alias("_size"), F.col("_place").alias("_at"))
    # What comes before the first shared shingle is not shared, which bounds the rest.
    possible = (f"component != _other AND 100 * least(size, _size) >= {PERCENT} * greatest(size, _size) AND "
                f"{100 + PERCENT} * (1 + least(size - _place, _size - _at)) >= {PERCENT} * (size + _size)")
    return prefix.where("apart").join(others, "shingle").where(possible).select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))


def near_duplicates(docs: DataFrame, length: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach, for each row.

    Links join rows whose sets of ``length``-word shingles (A-Z lower-cased)
    are at least 80 % alike.  A shorter text is one shingle; a text without
    words has an empty set and no link.  Rows with the same key are told
    apart only by their sets.
    """
    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    signed = held(with_sketch(docs, length, "_text").drop("_text"))
    nodes = held(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("_key").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = banded.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = held(banded.join(shared_bands, "band"))
    reach = members.groupBy("node").agg(F.sum("_n").alias("_reach"))
    pivots = members.join(reach, "node").groupBy("band").agg(F.max_by("node", F.struct("_reach", "node")).alias("pivot"))
    members = members.drop("_n").join(pivots, "band")
    needed = held(members.select(F.col("node").alias("_key")).distinct())
    sets = held(add_from_text(docs.join(small_side(needed), "_key", "left_semi"), "_text", "shingles binary",
                              lambda texts: [pa.array([s.tobytes() for s in _sets(texts, length)], pa.binary())])
                .select(F.col("_key").alias("node"), "shingles"))

    def links(pairs: DataFrame) -> DataFrame:
        return _confirmed(_confirmed(pairs.distinct(), nodes, "sketch", _likely), sets, "shingles", _linked)

    first = held(links(members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))))
    placed = held(members.join(components(first), "node", "left").withColumn("component", F.coalesce("component", "node")))
    usual = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("band").agg(F.max_by("component", F.struct("_n", "component")).alias("usual"), F.count(F.lit(1)).alias("_parts"))
             .where("_parts > 1").drop("_parts"))
    split = placed.join(usual, "band")
    apart = held(split.groupBy("node", "component").agg(F.bool_or(F.col("component") != F.col("usual")).alias("apart")))
    second = links(_by_rare_shingles(apart, sets))
    found = components(held(first.union(second)))
    of_set = nodes.select("set_a", "set_b", "node").join(found, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("_component"))
    return signed.join(of_set, ["set_a", "set_b"], "left").select(
        F.col("_key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("_key")).alias("component_id"))


def distinct_documents(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest key (null last); the columns stay.

    Keys may be null or repeated: rows are told apart by numbers of their own,
    which are written with them so that every later read sees the same ones.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates(numbered, key="_row").select("_row", "component_id")
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "_row")
    kept = (numbered.select("_row", key).join(groups, "_row").groupBy("component_id")
            .agg(F.min(order).alias("_first")).select("_first._row"))
    return numbered.join(kept, "_row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near-duplicates, by shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), length=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
