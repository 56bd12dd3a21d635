"""Sliding-window counts and heavy hitters against a brute-force count."""

import datetime as dt
import random
from collections import Counter, defaultdict

from moteflow.operators import frequent as freq

UTC = dt.timezone.utc
BASE = dt.datetime(2020, 3, 1, tzinfo=UTC)
BASE_US = int(BASE.timestamp()) * 1_000_000


def values_df(spark, rows):
    return spark.createDataFrame([(BASE + dt.timedelta(seconds=s), float(v)) for s, v in rows],
                                 "read_time timestamp, measurement double")


def two_panes(spark):
    # One window of two 30-second panes: 20.0 four times in each, plus four singletons.
    first = [(1, 20.0)] * 4 + [(2, 21.0), (3, 22.0)]
    second = [(31, 20.0)] * 4 + [(32, 23.0), (33, 24.0)]
    return values_df(spark, first + second)


def test_merged_counts_find_the_hot_value(spark):
    out = freq.frequent_values(two_panes(spark), "60 seconds", "30 seconds", k=2).collect()
    assert [(r.measurement, r.n, r.total, r.n_distinct) for r in out] == [(20.0, 8, 12, 5)]
    assert out[0].window_start == BASE.replace(tzinfo=None)
    assert freq.frequent_values(two_panes(spark), "60 seconds", "30 seconds", k=5).count() == 0


def test_per_pane_counts_are_strict(spark):
    # 4/12 equals 2/6: the strict test keeps nothing.
    assert freq.frequent_values_per_batch(two_panes(spark), "60 seconds", "30 seconds", k=2).count() == 0
    rows = freq.frequent_values_per_batch(two_panes(spark), "60 seconds", "30 seconds", k=1.5).collect()
    got = sorted((r.pane_start, r.window_start, r.n, r.n_distinct, r.total) for r in rows)
    # The one-pane window before qualifies too (4 * 3 > 1.5 * 6); the window
    # after does not count, as its last pane is empty.
    assert sorted((g[2], g[3], g[4]) for g in got) == [(4, 3, 6), (4, 6, 12), (4, 6, 12)]


def brute(rows, size, slide, k):
    """Every window holding a reading, counted directly from the rows."""
    windows = defaultdict(list)
    for s, v in rows:
        t = BASE_US + s * 1_000_000
        last = t - t % (slide * 1_000_000)
        start = last
        while start > t - size * 1_000_000:
            windows[start].append((t, v))
            start -= slide * 1_000_000
    counts, frequent = {}, set()
    for w, items in windows.items():
        c = Counter(v for _, v in items)
        counts[w] = (len(items), len(c), max(t for t, _ in items), c)
        for v, n in c.items():
            if n * len(c) > k * len(items):
                frequent.add((w, v, n))
    return counts, frequent


def test_windows_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(0, 900), rng.choice([18.0, 18.5, 19.0, 19.5, 20.0, 25.0])) for _ in range(300)]
    rows += [(rng.randrange(400, 430), 18.0) for _ in range(60)]
    df = values_df(spark, rows)
    size, slide, k = 120, 30, 2
    counts, frequent = brute(rows, size, slide, k)
    got = freq.window_distinct_values(df, f"{size} seconds", f"{slide} seconds").collect()
    assert len(got) == len(counts)
    for r in got:
        w = int(r.window_start.replace(tzinfo=UTC).timestamp()) * 1_000_000
        total, distinct, _, _ = counts[w]
        assert (r.total, r.n_distinct) == (total, distinct)
    hot = freq.frequent_values(df, f"{size} seconds", f"{slide} seconds", k).collect()
    assert {(int(r.window_start.replace(tzinfo=UTC).timestamp()) * 1_000_000, r.measurement, r.n) for r in hot} == frequent
    freqs = freq.window_relative_frequency(df, f"{size} seconds", f"{slide} seconds").collect()
    sums = defaultdict(float)
    for r in freqs:
        sums[r.window_start] += r.frequency
    assert all(abs(s - 1.0) < 1e-9 for s in sums.values())


def test_approximate_distinct_counts_are_close(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(0, 600), round(rng.uniform(10, 40), 1)) for _ in range(3000)]
    df = values_df(spark, rows)
    counts, _ = brute(rows, 300, 30, 5)
    for r in freq.approx_distinct_per_window(df, "300 seconds", "30 seconds").collect():
        w = int(r.window_start.replace(tzinfo=UTC).timestamp()) * 1_000_000
        exact = counts[w][1]
        assert r.total == counts[w][0]
        assert abs(r.n_distinct - exact) <= max(1, 0.02 * exact)


def test_latest_window_uses_only_the_last_full_window(spark):
    df = two_panes(spark)
    rows = freq.latest_window(df, freq.latest_time(df), "60 seconds", "30 seconds", k=2).collect()
    assert [(r.measurement, r.n, r.total) for r in rows] == [(20.0, 8, 12)]


def test_rounding_before_counting(spark):
    df = values_df(spark, [(1, 17.95), (2, 17.9), (3, 18.25)])
    vals = sorted(r.measurement for r in freq.rounded_values(df).collect())
    assert vals == [17.9, 17.9, 18.2]


def test_approximate_heavy_hitters_keep_the_bounds(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(0, 600), rng.choice([18.0, 18.1, 18.2, 19.0, 21.5])) for _ in range(400)]
    rows += [(rng.randrange(0, 600), round(rng.uniform(10, 40), 1)) for _ in range(400)]
    rows += [(rng.randrange(200, 260), 30.0) for _ in range(80)]
    df = values_df(spark, rows)
    size, slide, k = 120, 30, 2
    counts, _ = brute(rows, size, slide, k)
    got = {(int(r.window_start.replace(tzinfo=UTC).timestamp()) * 1_000_000, r.measurement): r
           for r in freq.approx_frequent_values(df, f"{size} seconds", f"{slide} seconds", k).collect()}
    for w, (total, distinct, last, c) in counts.items():
        for v, n in c.items():
            if n * distinct > 1.05 * k * total:
                assert (w, v) in got
            if n * distinct < 0.95 * k * total:
                assert (w, v) not in got
    for (w, v), r in got.items():
        total, distinct, last, c = counts[w]
        assert r.total == total and abs(r.n - c[v]) <= 0.01 * total
        assert abs(r.n_distinct - distinct) <= max(1, 0.02 * distinct)
        assert int(r.last_ts.replace(tzinfo=UTC).timestamp() * 1_000_000) == last


def test_per_batch_windows_are_summed_before_values_are_expanded(spark):
    found = freq.frequent_values_per_batch(two_panes(spark), "60 seconds", "30 seconds", k=1.5)
    # A window function over the expanded rows would send every value once for each of its windows.
    assert "Window [" not in found._jdf.queryExecution().optimizedPlan().toString()
