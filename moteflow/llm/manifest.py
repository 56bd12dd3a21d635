"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Each row becomes a digest, a leaf.  Leaves of one group (such as a source) are
ordered by key and reduced three at a time to the group's root; the groups'
roots are reduced in the same way to the dataset's root.  With the digests
beside its path, any row can be checked against the root alone.

No task sorts the leaves.  The keys of each group are merged into bitmaps, and a
directory of their bit counts tells how many keys lie below any given one: that
is the leaf's place in its tree.  Leaves are then gathered in arrays of fixed
size, keyed by place, and each array is reduced by several levels at once, so a
group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moteflow.operators.feed import number_in_order
from moteflow.session import new_work_dir

FAN_OUT = 3
# Levels that are reduced in one array, which so holds at most 729 nodes.
LEVELS = 6
SLOTS = FAN_OUT ** LEVELS
# A bitmap covers so many consecutive keys.
BITMAP_BITS = 15
# Stands for a null key, below all others.
NO_KEY = -(1 << 62)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its value, or as ``-`` if null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once, compressed, to the shared work folder."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sum_before(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows in ``order``, without a window over the whole table."""
    placed = _stored(rows.orderBy(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = placed.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0))).drop("_part", "_offset"))


def _bits_below(bits: str, place: str) -> Column:
    """How many bits of a bitmap are set below a place."""
    whole = F.bitmap_count(F.expr(f"substring({bits}, 1, {place} div 8)"))
    byte = F.conv(F.hex(F.expr(f"substring({bits}, {place} div 8 + 1, 1)")), 16, 10).cast("int")
    return whole + F.bit_count(byte.bitwiseAND(F.expr(f"shiftleft(1, {place} % 8) - 1")))


def with_places(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``at``, the number of leaves of the same ``group`` that come before; also return each group's size.

    Leaves are ordered by ``key`` (null first).  A bitmap cannot hold a key
    twice, so keys near a repeated one are numbered in sorted order instead,
    with equal keys in order of their leaves.
    """
    keyed = leaves.withColumn("_high", F.coalesce(F.shiftright("key", BITMAP_BITS), F.lit(NO_KEY))).withColumn(
        "_low", F.coalesce(F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1), F.lit(0)))
    bitmaps = _stored(keyed.groupBy("group", "_high").agg(
        F.bitmap_construct_agg("_low").alias("_bits"), F.count(F.lit(1)).alias("_n")), "bitmaps")
    ranked = _stored(sum_before(bitmaps.select("group", "_high", "_n", (F.bitmap_count("_bits") < F.col("_n")).alias("_repeats")),
                                ["group", "_high"], "_n", "_before"), "directory")
    groups = ranked.groupBy("group").agg(F.min("_before").alias("_first"), F.sum("_n").alias("size"))
    directory = ranked.join(groups, "group").select("group", "_high", "_repeats", (F.col("_before") - F.col("_first")).alias("_start"))
    columns = [*leaves.columns, "at"]
    found = keyed.join(directory.where("NOT _repeats").join(bitmaps, ["group", "_high"]), ["group", "_high"])
    placed = found.withColumn("at", F.col("_start") + _bits_below("_bits", "_low")).select(*columns)
    repeats = directory.where("_repeats")
    if not repeats.isEmpty():
        numbered = number_in_order(keyed.join(repeats, ["group", "_high"]), "group", "_high", "_low", "leaf", name="_seq")
        first = numbered.groupBy("group", "_high").agg(F.min("_seq").alias("_least"))
        placed = placed.union(numbered.join(first, ["group", "_high"]).withColumn(
            "at", F.col("_start") + F.col("_seq") - F.col("_least")).select(*columns))
    return placed, groups.select("group", "size")


def _arrays(nodes: DataFrame, done: int, *carried: str) -> DataFrame:
    """Nodes of each group in arrays of ``SLOTS``, with the levels to reduce there after ``done`` levels."""
    height = sum((F.col("size") > FAN_OUT ** i).cast("int") for i in range(40))
    levels = F.greatest(F.lit(0), F.least(F.lit(LEVELS), height - done))
    return _stored(nodes.groupBy("group", F.expr(f"`at` div {SLOTS}").alias("block")).agg(
        F.first(levels).alias("levels"), F.first("size").alias("size"),
        F.collect_list(F.struct("at", "node", *carried)).alias("slots")), "nodes")


def _in_place(slots: pa.StructArray) -> pa.StructArray:
    """Each slot at the place that its key gives."""
    order = np.empty(len(slots), np.int64)
    order[slots.field("at").to_numpy() % SLOTS] = np.arange(len(slots))
    return slots.take(pa.array(order))


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the levels above them."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([_digest("".join(tree[-1][i:i + FAN_OUT])) for i in range(0, len(tree[-1]), FAN_OUT)])
    return tree


@F.arrow_udf(StringType())
def _top(slots: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array([_reduced(_in_place(s.values).field("node").to_pylist(), n)[-1][0] for s, n in zip(slots, levels.to_pylist())], pa.string())


def _path(tree: list[list[str]], at: int) -> list[str]:
    """What stands before and after a node in its run, level by level."""
    path = []
    for nodes in tree[:-1]:
        start = at - at % FAN_OUT
        path += ["".join(nodes[start:at]), "".join(nodes[at + 1:start + FAN_OUT])]
        at //= FAN_OUT
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a node leads to along its path."""
    for before, after in zip(path[::2], path[1::2]):
        node = _digest(before + node + after)
    return node


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each array with its own path: the path, root and place of every node in it."""
    for batch in batches:
        for group, levels, slots, above, subroot in zip(*batch.columns):
            slots = _in_place(slots.values)
            tree = _reduced(slots.field("node").to_pylist(), levels.as_py())
            above = above.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([group.as_py()] * len(slots)), slots.field("at"), slots.field("node"),
                 pa.array([_path(tree, i) + above for i in range(len(slots))], pa.list_(pa.string())),
                 pa.array([subroot.as_py()] * len(slots), pa.string())], ["group", "block", "node", "above", "subroot"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each array of leaves with its own path: the proof of every leaf, and the root it now leads to."""
    for batch in batches:
        for levels, slots, above, subroot in zip(*batch.columns):
            slots = _in_place(slots.values)
            leaves = slots.field("node").to_pylist()
            tree, above = _reduced(leaves, levels.as_py()), above.as_py()
            paths = [_path(tree, i) + above for i in range(len(leaves))]
            yield pa.RecordBatch.from_arrays(
                [slots.field("key"), slots.field("node"), pa.array([subroot.as_py()] * len(leaves), pa.string()),
                 pa.array([_digest("".join(p)) for p in paths]),
                 pa.array([fold(now or leaf, p) for now, leaf, p in zip(slots.field("now").to_pylist(), leaves, paths)])],
                ["key", "leaf", "subroot", "proof_sha256", "folded_root"])


def _reduce(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """The arrays of every round, until each group has one node left."""
    rounds = []
    most = nodes.agg(F.max("size")).first()[0]
    while True:
        rounds.append(_arrays(nodes, LEVELS * len(rounds), *carried))
        most, carried = -(-most // SLOTS), ()
        nodes = rounds[-1].select("group", F.col("block").alias("at"), "size", _top("slots", "levels").alias("node"))
        if most == 1:
            return [*rounds, nodes]


def dataset_manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "source",
                     received: dict[str, str] | None = None) -> DataFrame:
    """Leaf, group root, dataset root and proof of every row, and whether the row as received still proves.

    ``fields`` are the columns that a leaf covers.  ``received`` names, for
    some of them, the columns that hold their values as they are now (by
    default, all are as they were).  ``folded_root`` follows from the leaf as
    it is now and the original digests beside its path; the row is ``verified``
    if that is the root.  ``proof_sha256`` digests those neighbours.

    Returns ``key`` under its own name with these columns; other columns don't
    matter.  Groups are ordered by their bytes as text, null first.  Null keys
    come first in their group, and rows with the same key in order of their
    leaves.  An empty table gives an empty result.
    """
    now = {f: (received or {}).get(f, f) for f in fields}
    leaf, current = (row_digest(*[F.col(f"`{c}`") for c in names]) for names in (fields, now.values()))
    leaves = _stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("group"),
        F.col(f"`{key}`").cast("bigint").alias("key"), leaf.alias("leaf"), current.alias("now"))
        .withColumn("now", F.expr("nullif(now, leaf)")), "leaves")
    result = f"key bigint, leaf string, subroot string, proof_sha256 string, folded_root string"
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], result.replace("folded_root", "root string, folded_root") + ", verified boolean").withColumnRenamed("key", key)

    placed, groups = with_places(leaves)
    *rounds, subroots = _reduce(placed.join(groups, "group").withColumnRenamed("leaf", "node"), "key", "now")
    ordered = sum_before(subroots.select("group", "node", F.lit(1).alias("one")), ["group"], "one", "at")
    count = ordered.count()
    # The groups' roots are the leaves of one more tree, whose places lead back to the groups.
    *upper, root = _reduce(ordered.select(F.lit("").alias("group"), "at", "node", F.lit(count).cast("bigint").alias("size")))
    root = root.first()["node"]

    def spread(paths: DataFrame, arrays: DataFrame) -> DataFrame:
        return arrays.join(paths.select("group", "block", "above", "subroot"), ["group", "block"])

    paths = docs.sparkSession.createDataFrame([("", 0, [], None)], "group string, block bigint, above array<string>, subroot string")
    schema = "group string, block bigint, node string, above array<string>, subroot string"
    for arrays in reversed(upper):
        paths = spread(paths, arrays).select("group", "levels", "slots", "above", "subroot").mapInArrow(_paths, schema)
    paths = paths.select(F.col("block").alias("at"), "above", F.col("node").alias("subroot")).join(
        ordered.select("at", "group"), "at").withColumn("block", F.lit(0).cast("bigint"))
    for arrays in reversed(rounds[1:]):
        paths = spread(paths, arrays).select("group", "levels", "slots", "above", "subroot").mapInArrow(_paths, schema)
    return (spread(paths, rounds[0]).select("levels", "slots", "above", "subroot").mapInArrow(_proofs, result)
            .select(F.col("key").alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
