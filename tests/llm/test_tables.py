"""Mixing, sharding and search over whole tables."""

import time

import numpy as np
import texts
from pyspark.sql import functions as F

from moteflow.llm.batches import stored
from moteflow.llm.mixing import mix_sources, mixed_texts, word_count
from moteflow.llm.neighbours import Centroids, nearest
from moteflow.llm.sharding import hilbert_index, hilbert_shards


def test_targets_and_copies(spark):
    docs = texts.frame(spark, texts.copies(seed=6)).withColumn("size", word_count(F.col("text")))
    rows = mix_sources(docs).collect()
    sizes, targets, taken, longest = {}, {}, {}, {}
    for r in rows:
        words = sum(c.words for c in r.copies)
        assert words in (0, r.size, 2 * r.size)
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + words
        targets[r.source] = r.target
    weights = dict(zip([*sorted(s for s in sizes if s), None], (3, 1, 2, 3)))
    full = set()
    while True:  # share by weight, fix the sources above their limit, and share again
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        unit = rest / sum(weights[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and unit * weights[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for s in sizes:
        assert abs(targets[s] - (2 * sizes[s] if s in full else unit * weights[s])) < 1e-6
        assert abs(taken[s] - targets[s]) <= longest[s] / 2 + 1
    mixed = mixed_texts(docs)
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixed.select("shard").distinct().count() == 16
    assert {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}


def test_empty_tables(spark):
    docs = texts.frame(spark, [])
    assert mix_sources(docs).count() == 0
    assert hilbert_shards(docs, ["lang", "source"], ["doc_id"]).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.indices((16, 16, 16)).reshape(3, -1)
    order = np.argsort(hilbert_index(points))
    assert (np.abs(np.diff(points[:, order])).sum(axis=0) == 1).all()


def test_shards_are_equal_runs(spark):
    rows = hilbert_shards(texts.frame(spark, texts.copies()), ["source", "lang"], ["doc_id"]).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_nearest_finds_most_and_scores_exactly(spark):
    rng = np.random.default_rng(0)
    made = rng.normal(size=(3000, 8)) + rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)] * 3
    made[::50] = made[0]  # many equal vectors, so ids decide
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] + [1.0] * 7), (5060, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 20):
        scores = made @ made[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 150 and all(r.query_id < 3000 and r.vec_id < 3000 for r in found)


def test_lists_near_a_very_common_vector_are_read():
    rng = np.random.default_rng(1)
    made = rng.normal(size=(20_000, 16)) + rng.normal(size=(300, 16))[rng.integers(0, 300, 20_000)] * 2
    made[::3] = made[0]
    centroids = Centroids(made, np.sqrt((made * made).sum(1).max()), 300)
    lists = centroids.lists_of(made)
    numbers, sizes = np.unique(np.concatenate(lists), return_counts=True)
    centroids.link(dict(zip(numbers.tolist(), sizes.tolist())), 84)
    queries = made[0] + rng.normal(size=(100, 16)) * 0.5
    others = np.flatnonzero(np.arange(len(made)) % 3)
    hits = 0
    for query, read in zip(queries, centroids.probes(queries)):
        best = others[np.argsort(-(made[others] @ query))[:20]]
        hits += sum(bool(np.isin(lists[i], read).any()) for i in best)
    assert hits >= 0.95 * 20 * len(queries)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    before = shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 7
