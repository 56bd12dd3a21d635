"""Nearest neighbours by largest inner product, from balanced posting lists.

Centroids are fitted on a bounded sample of the vectors; every vector then goes
to the list of its nearest centroid, and near a boundary to further lists too.
A query walks a graph over the centroids and scans the lists whose distance is
within a ratio of the nearest one's.  Lists are stored in blocks of bounded
size, so a list with many equal or close vectors is scanned by many tasks.

Inner products become distances by one more dimension, which gives all vectors
the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moteflow.llm.batches import held, read_table

# The centroids are fitted on at most so many vectors, those whose ids hash lowest.
SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 4096
# A vector also goes to lists at most this much farther than its nearest; a query reads lists by the other ratio.
REPLICA_RATIO, REPLICAS = 1.05, 4
PROBE_RATIO, PROBES = 1.35, 48
BLOCK = 2048
LINKS = 16


def _rows(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


class Centroids:
    """Centroids with a graph that links each filled list's to its nearest ones.

    Equal vectors count once in the fit, so however many there are, they draw
    only one centroid to their place.
    """

    def __init__(self, sample: np.ndarray, longest: float, lists: int, rounds: int = 12):
        self.longest = longest
        points = np.unique(self.lifted(sample), axis=0)
        lists = min(lists, len(points))
        rng = np.random.default_rng(5)
        self.points = points[rng.choice(len(points), lists, replace=False)]
        weight = np.ones(lists)
        for _ in range(rounds):
            # Full clusters look farther away, which evens the lists out.
            near = np.argmin(_distances(points, self.points) * weight, axis=1)
            size = np.bincount(near, minlength=lists)
            total = np.zeros_like(self.points)
            np.add.at(total, near, points)
            self.points = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], self.points)
            weight *= np.clip(size * lists / len(points), 0.5, 2) ** 0.3

    def link(self, sizes: dict[int, int], least: int) -> None:
        """Build the graph over the lists that hold vectors; a query reads at least ``least`` of these if it can."""
        self.numbers = np.array(sorted(sizes))
        self.sizes, self.least = np.array([sizes[n] for n in self.numbers]), least
        self.filled = self.points[self.numbers]
        order = np.argsort(_distances(self.filled, self.filled), axis=1, kind="stable")
        # Random links beside the near ones keep distant groups of centroids reachable.
        further = np.random.default_rng(6).integers(0, len(order), (len(order), 4))
        self.links = np.hstack([order[:, :LINKS + 1], further])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors * vectors).sum(1), 0))
        return np.hstack([vectors, rest[:, None]])

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Lists that hold each vector."""
        far = np.sqrt(_distances(self.lifted(vectors), self.points))
        order = np.argsort(far, axis=1, kind="stable")[:, :REPLICAS]
        near = np.take_along_axis(far, order, 1)
        keep = near <= near[:, :1] * REPLICA_RATIO
        return [o[k] for o, k in zip(order, keep)]

    def probes(self, queries: np.ndarray) -> list[np.ndarray]:
        """Lists to read for each query, found by walking the graph from a few entries."""
        queries = np.hstack([queries, np.zeros((len(queries), 1))])
        width = min(PROBES, len(self.filled))
        beam = np.tile(np.linspace(0, len(self.filled) - 1, width).astype(int), (len(queries), 1))
        while True:
            reached = np.sort(np.hstack([beam, self.links[beam].reshape(len(queries), -1)]), axis=1)
            far = ((self.filled * self.filled).sum(1)[reached]
                   - 2 * np.einsum("qd,qkd->qk", queries, self.filled[reached]))
            far[:, 1:][reached[:, 1:] == reached[:, :-1]] = np.inf
            best = np.take_along_axis(reached, np.argsort(far, axis=1, kind="stable")[:, :width], 1)
            if np.array_equal(best, beam):
                break
            beam = best
        out = []
        for query, found in zip(queries, beam):
            far = np.sqrt(_distances(query[None], self.filled[found])[0])
            near = found[far <= far[0] * PROBE_RATIO]
            if self.sizes[near].sum() < self.least:
                # Too few vectors so close by: take the nearest lists of all until there are enough.
                near = np.argsort(_distances(query[None], self.filled)[0], kind="stable")
                near = near[:np.searchsorted(np.cumsum(self.sizes[near]), self.least) + 1]
            out.append(self.numbers[near])
        return out


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def _listed(vectors: DataFrame, lists_of, shared) -> DataFrame:
    """A row of ``id`` and ``vector`` for each list that ``lists_of`` names, and the list's ``turn`` in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = lists_of(shared.value, _rows(part.column(1)))
                rows = part.take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                turns = np.concatenate([np.arange(len(f)) for f in found])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(found), pa.int32()), pa.array(turns, pa.int32())],
                                                 ["id", "vector", "list", "turn"])

    return vectors.mapInArrow(run, "id bigint, vector array<double>, list int, turn int")


def _blocks(listed: DataFrame, name: str, *further: str) -> DataFrame:
    """Each list as rows of about ``BLOCK`` vectors."""
    sizes = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_parts"))
    # At most MOST_LISTS rows.
    return (listed.join(F.broadcast(sizes), "list").groupBy("list", F.pmod(F.xxhash64("id"), "_parts").alias("_part"))
            .agg(F.collect_list(F.struct("id", "vector", *further)).alias(name)).drop("_part"))


def _scan(count: int):
    """Best ``count`` candidates of each block for each query beside it, of those that reach the query's ``bound``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, stored = (batch.column(c).slice(i, 1).flatten() for c in (0, 1))
                query_ids, ids = (c.field("id").to_numpy() for c in (asked, stored))
                queries, vectors = (_rows(c.field("vector")) for c in (asked, stored))
                bounds = asked.field("bound").to_numpy()
                out: list[list[np.ndarray]] = [[], [], []]
                for query_id, query, rough, bound in zip(query_ids, queries, queries @ vectors.T, bounds):
                    rough[ids == query_id] = -np.inf
                    least = np.partition(rough, -count)[-count] if len(rough) > count else -np.inf
                    # Equal vectors get equal scores only if each is summed in the same order.
                    found = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least) if least > -np.inf else 1)) & (rough > -np.inf))
                    scores = (vectors[found] * query).sum(axis=1)
                    found, scores = found[scores >= bound], scores[scores >= bound]
                    best = np.lexsort((ids[found], -scores))[:count]
                    for column, values in zip(out, (np.full(len(best), query_id), ids[found][best], scores[best])):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest ``vectors`` found for each of ``queries`` but itself.

    Both have ``vec_id`` and ``embedding``, of one length; unusable vectors
    take no part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    inner product ``score``; ties go to the smaller id.  A table of under two
    lists' size is searched whole, so few candidates are all found.
    """
    names = [F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")]
    stored, asked = (usable(d).select(*names) for d in (vectors, queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size, longest = stored.agg(F.count(F.lit(1)), F.max(length)).first()
    if not size:
        return stored.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    sample = np.array([r["vector"] for r in stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    lists = max(1, min(size // LIST_SIZE, MOST_LISTS, len(sample) // 4)) if size >= 2 * LIST_SIZE else 1
    share = vectors.sparkSession.sparkContext.broadcast
    centroids = Centroids(sample, longest, lists)
    listed = held(_listed(stored, Centroids.lists_of, share(centroids)))
    # A vector is in at most REPLICAS lists.
    centroids.link({row["list"]: row["count"] for row in listed.groupBy("list").count().collect()}, REPLICAS * (count + 1))
    postings = _blocks(listed, "stored")
    probes = held(_listed(asked, Centroids.probes, share(centroids)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(asking: DataFrame, before: DataFrame | None = None) -> DataFrame:
        found = (_blocks(asking, "asked", "bound").join(postings, "list").select("asked", "stored")
                 .mapInArrow(_scan(count), "query_id bigint, vec_id bigint, score double"))
        found = (found if before is None else found.union(before)).distinct()
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # The nearest list gives each query a score to reach; further lists pass on only what does.
    first = held(best(probes.where("turn = 0").withColumn("bound", F.lit(float("-inf")))))
    bounds = first.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    rest = probes.where("turn > 0").join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    return best(rest, first.drop("rank")).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
