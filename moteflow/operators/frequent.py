"""Unusually frequent values in sliding event-time windows.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch, so each reading falls in ``size / slide`` windows (120 for
one hour sliding by 30 seconds).  Expanding readings into windows would copy
every row that many times.  Instead readings are first counted per
slide-sized pane and value; only those pane rows, whose number is bounded by
panes x distinct values rather than by readings, are expanded into windows.

A value is frequent in a window when it is more than ``k`` times as frequent
as a uniform share: ``n / total > k / n_distinct``, tested in integers as
``n * n_distinct > k * total``.

The per-batch mode counts each pane on its own, as a stream counting value
frequencies batch by batch does: each pane's counts stand alone against the
whole window's total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moteflow.functions.numbers import round_tenth
from moteflow.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, align_micros, seconds
from moteflow.operators.readings import latest_time

DEFAULT_SIZE = "1 hour"
DEFAULT_SLIDE = "30 seconds"
# Register size of the distinct-value sketches: 2^16 registers, about 0.4%
# relative standard error, exact for small counts.
SKETCH_LG_K = 16


def _steps(size, slide) -> tuple[int, int, int]:
    size_us = seconds(size) * MICROS_PER_SECOND
    slide_us = seconds(slide) * MICROS_PER_SECOND
    if size_us <= 0 or slide_us <= 0 or size_us % slide_us:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_us, slide_us, size_us // slide_us


def rounded_values(readings: DataFrame) -> DataFrame:
    """Replace each measurement with its value rounded to one decimal."""
    return readings.withColumn("measurement", round_tenth(F.col("measurement")))


def pane_counts(values: DataFrame, slide="30 seconds") -> DataFrame:
    """Count each value per slide-sized pane: ``(pane_us, measurement, n, last_ts)``."""
    slide_us = seconds(slide) * MICROS_PER_SECOND
    return (values.select(align_micros(F.col("read_time"), slide_us).alias("pane_us"),
                          "measurement", "read_time")
            .groupBy("pane_us", "measurement")
            .agg(F.count(F.lit(1)).alias("n"), F.max("read_time").alias("last_ts")))


def expand_to_windows(panes: DataFrame, size_us: int, slide_us: int) -> DataFrame:
    """Each pane row once per window that holds the pane, as ``window_us``."""
    offsets = F.sequence(F.lit(0), F.lit(size_us // slide_us - 1))
    return (panes.withColumn("_i", F.explode(offsets))
            .withColumn("window_us", F.col("pane_us") - F.col("_i").cast("long") * F.lit(slide_us)).drop("_i"))


def with_window_bounds(df: DataFrame, size_us: int) -> DataFrame:
    return df.withColumn("window_start", F.timestamp_micros(F.col("window_us"))).withColumn(
        "window_end", F.timestamp_micros(F.col("window_us") + F.lit(size_us)))


def window_value_rows(panes: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE) -> DataFrame:
    """Merge pane counts into per window and value counts, plus the value's latest time.

    Pane rows are shuffled once, by value and time bucket (a day, or the
    window size if longer), and expanded where they land: each window is
    summed in the bucket where it starts, so the first panes of a bucket are
    also sent to the bucket before.  A value present in every pane (a stuck
    sensor) is thereby split by day instead of landing in one task, and the
    expanded rows never cross the network.
    """
    size_us, slide_us, _ = _steps(size, slide)
    bucket_us = max(MICROS_PER_DAY, size_us)
    bucket = F.floor(F.col("pane_us") / F.lit(bucket_us)).cast("long")
    reaches_back = F.col("pane_us") - F.lit(size_us - slide_us) < bucket * F.lit(bucket_us)
    targets = F.when(reaches_back, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    routed = (panes.withColumn("bucket", F.explode(targets))
              .repartition("measurement", "bucket"))
    expanded = expand_to_windows(routed, size_us, slide_us)
    own = F.floor(F.col("window_us") / F.lit(bucket_us)).cast("long") == F.col("bucket")
    counted = (expanded.where(own)
               .groupBy("bucket", "measurement", "window_us")
               .agg(F.sum("n").cast("bigint").alias("n"), F.max("last_ts").alias("last_ts"))
               .drop("bucket"))
    return with_window_bounds(counted, size_us)


def window_value_counts(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE) -> DataFrame:
    """Per window and value present in it: ``n``, plus the value's latest time."""
    return window_value_rows(pane_counts(values, slide), size, slide)


def with_window_totals(counted: DataFrame) -> DataFrame:
    """Add each window's ``total``, ``n_distinct`` and ``window_last_ts``."""
    w = Window.partitionBy("window_us")
    return (counted.withColumn("total", F.sum("n").over(w).cast("bigint"))
            .withColumn("n_distinct", F.count(F.lit(1)).over(w).cast("bigint"))
            .withColumn("window_last_ts", F.max("last_ts").over(w)))


def window_distinct_values(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE) -> DataFrame:
    """Per window: readings, distinct values and the latest reading time."""
    counted = window_value_counts(values, size, slide)
    return (counted.groupBy("window_us", "window_start", "window_end")
            .agg(F.sum("n").cast("bigint").alias("total"),
                 F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
                 F.max("last_ts").alias("last_ts"))
            .drop("window_us"))


def window_relative_frequency(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE) -> DataFrame:
    """Each value's share of its window's readings."""
    counted = with_window_totals(window_value_counts(values, size, slide))
    return counted.select("window_start", "window_end", "measurement",
                          (F.col("n") / F.col("total")).alias("frequency"))


def _pane_window_totals(panes: DataFrame, size_us: int, slide_us: int) -> DataFrame:
    """``total``, ``n_distinct`` (pane, value) pairs and ``last_ts`` of each window whose last pane holds a reading.

    Panes are summed up before they are expanded, so these rows follow the time covered, not the values.
    """
    totals = panes.groupBy("pane_us").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs"), F.max("last_ts").alias("last_ts"))
    last_pane = F.col("window_us") + F.lit(size_us - slide_us)
    return (expand_to_windows(totals, size_us, slide_us).groupBy("window_us")
            .agg(F.sum("n").cast("bigint").alias("total"), F.sum("pairs").cast("bigint").alias("n_distinct"),
                 F.max(F.when(F.col("pane_us") == last_pane, F.col("last_ts"))).alias("last_ts"))
            .where(F.col("last_ts").isNotNull()))


FREQUENT_COLUMNS = ("window_start", "window_end", "measurement", "n", "total", "n_distinct",
                    "frequency", "last_ts")


def frequent_from_panes(panes: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, k: float = 5,
                        per_batch: bool = False) -> DataFrame:
    """Frequent values of every window, from pane counts ``(pane_us, measurement, n, last_ts)``.

    Merged counting sums a value's panes in each window.  Per-batch counting
    lets each pane's counts stand alone: ``n_distinct`` is the number of
    (pane, value) pairs in the window, only windows whose last pane holds a
    reading count, and ``last_ts`` is the latest time in that last pane.
    """
    size_us, slide_us, _ = _steps(size, slide)
    if not per_batch:
        counted = with_window_totals(window_value_rows(panes, size, slide))
        return (counted.where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total"))
                .select("window_start", "window_end", "measurement", "n", "total", "n_distinct",
                        (F.col("n") / F.col("total")).alias("frequency"),
                        F.col("window_last_ts").alias("last_ts")))
    windows = _pane_window_totals(panes, size_us, slide_us)
    # The smallest mean count of a pane's windows: only values above k times that, less rounding, can pass in one of them.
    panes_of = F.explode(F.sequence(F.lit(0), F.lit(size_us // slide_us - 1)))
    means = (windows.select("window_us", (F.col("total") / F.col("n_distinct")).alias("mean"), panes_of.alias("_i"))
             .groupBy((F.col("window_us") + F.col("_i").cast("long") * F.lit(slide_us)).alias("pane_us")).agg(F.min("mean").alias("mean")))
    able = panes.join(means, "pane_us").where(F.col("n") > F.lit(k) * F.col("mean") - F.lit(1e-6) * F.col("n")).drop("mean", "last_ts")
    rows = (expand_to_windows(able, size_us, slide_us).join(windows, "window_us")
            .where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total")))
    return with_window_bounds(rows, size_us).select(
        F.timestamp_micros(F.col("pane_us")).alias("pane_start"), "window_start", "window_end",
        "measurement", F.col("n").cast("bigint").alias("n"), "total", "n_distinct",
        (F.col("n") / F.col("total")).alias("frequency"), "last_ts")


def frequent_values(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, k: float = 5) -> DataFrame:
    """Values with ``n * n_distinct > k * total`` in each window (merged counts)."""
    return frequent_from_panes(pane_counts(values, slide), size, slide, k)


def frequent_values_per_batch(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                              k: float = 5) -> DataFrame:
    """Literal per-batch counting: each slide-sized pane's value counts stand alone."""
    return frequent_from_panes(pane_counts(values, slide), size, slide, k, per_batch=True)


def latest_window(values: DataFrame, last_time: Column, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                  k: float = 5) -> DataFrame:
    """Frequent values of the one window that ends with the pane holding ``last_time``.

    Only readings of that window are read, so the cost does not grow with
    the history kept.
    """
    size_us, slide_us, _ = _steps(size, slide)
    end_us = (F.unix_micros(last_time) - F.pmod(F.unix_micros(last_time), F.lit(slide_us))
              + F.lit(slide_us))
    start = F.timestamp_micros(end_us - F.lit(size_us))
    end = F.timestamp_micros(end_us)
    inside = values.where((F.col("read_time") >= start) & (F.col("read_time") < end))
    counted = inside.groupBy("measurement").agg(F.count(F.lit(1)).alias("n"),
                                                F.max("read_time").alias("last_ts"))
    # One row per distinct value of a single window: a small, bounded set.
    w = Window.partitionBy()
    counted = (counted.withColumn("total", F.sum("n").over(w).cast("bigint"))
               .withColumn("n_distinct", F.count(F.lit(1)).over(w).cast("bigint"))
               .withColumn("window_last_ts", F.max("last_ts").over(w)))
    return (counted.where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total"))
            .select(start.alias("window_start"), end.alias("window_end"), "measurement",
                    F.col("n").cast("bigint").alias("n"), "total", "n_distinct",
                    (F.col("n") / F.col("total")).alias("frequency"),
                    F.col("window_last_ts").alias("last_ts")))


def whole_degrees(measurement: Column) -> Column:
    """The greatest whole number not above a measurement, as a double."""
    return F.when(F.abs(measurement) < float(1 << 53), F.floor(measurement).cast("double")).otherwise(measurement)


def frequent_ranges(readings: DataFrame, size="24 hours", slide="6 hours", k: float = 2) -> DataFrame:
    """One-degree ranges with ``n * n_distinct > k * total`` in each window, ranked by their readings.

    ``rank`` counts all of a window's ranges, the most frequent first and the
    lower one first among equals.  A window holds at most as many rows as the
    measurements span degrees, so ranking it in one task is cheap.
    """
    ranges = readings.withColumn("measurement", whole_degrees(F.col("measurement")))
    counted = with_window_totals(window_value_counts(ranges, size, slide))
    order = Window.partitionBy("window_us").orderBy(F.desc("n"), "measurement")
    return (counted.withColumn("rank", F.row_number().over(order))
            .where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total"))
            .select("window_start", "window_end", "rank", F.col("measurement").alias("bucket"), "n", "total", "n_distinct",
                    (F.col("n") / F.col("total")).alias("frequency"), F.col("window_last_ts").alias("last_ts"))
            .orderBy("window_start", "rank"))


def _window_sketches(values: DataFrame, size, slide, lg_k: int) -> DataFrame:
    """Per window: exact ``total`` and ``last_ts``, HLL estimate ``n_distinct``.

    Each pane keeps one mergeable sketch.  Panes are grouped into blocks of
    ``size / slide`` panes aligned to multiples of the window size, so every
    window is the tail of one block plus the head of the next.  Running
    unions within each block (forward for heads, backward for tails) make
    each window the union of just two sketches, instead of one per pane.
    """
    size_us, slide_us, m = _steps(size, slide)
    panes = (values.select(align_micros(F.col("read_time"), slide_us).alias("pane_us"),
                           F.xxhash64(F.col("measurement") + 0.0).alias("v"), "read_time")
             .groupBy("pane_us")
             .agg(F.count(F.lit(1)).alias("n"), F.max("read_time").alias("last"),
                  F.hll_sketch_agg("v", lg_k).alias("sk")))
    panes = panes.select(F.floor(F.col("pane_us") / F.lit(size_us)).cast("long").alias("block"),
                         (F.pmod(F.col("pane_us"), F.lit(size_us)) / F.lit(slide_us)).cast("int").alias("pos"),
                         "n", "last", "sk")
    # Every position of each block with data, and of the block before it,
    # whose windows reach into it.
    blocks = panes.select("block").union(panes.select((F.col("block") - 1).alias("block"))).distinct()
    grid = (blocks.withColumn("pos", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
            .join(panes, ["block", "pos"], "left"))
    head = Window.partitionBy("block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    tail = Window.partitionBy("block").orderBy(F.col("pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    runs = grid.select(
        "block", "pos",
        F.sum("n").over(head).alias("head_n"), F.max("last").over(head).alias("head_last"),
        F.hll_union_agg("sk").over(head).alias("head_sk"),
        F.sum("n").over(tail).alias("tail_n"), F.max("last").over(tail).alias("tail_last"),
        F.hll_union_agg("sk").over(tail).alias("tail_sk"))
    tails = runs.select("block", "pos", "tail_n", "tail_last", "tail_sk")
    heads = runs.select((F.col("block") - 1).alias("block"), (F.col("pos") + 1).alias("pos"),
                        "head_n", "head_last", "head_sk")
    windows = tails.join(heads, ["block", "pos"], "left")
    total = F.coalesce(F.col("tail_n"), F.lit(0)) + F.coalesce(F.col("head_n"), F.lit(0))
    # A running union over positions without data is an empty default-size
    # sketch; the running counts say which side actually holds readings.
    both = F.hll_union(F.col("tail_sk"), F.col("head_sk"), True)
    sketch = (F.when(F.coalesce(F.col("head_n"), F.lit(0)) == 0, F.col("tail_sk"))
              .when(F.coalesce(F.col("tail_n"), F.lit(0)) == 0, F.col("head_sk")).otherwise(both))
    start_us = F.col("block") * F.lit(size_us) + F.col("pos").cast("long") * F.lit(slide_us)
    return (windows.select(start_us.alias("window_us"), total.cast("bigint").alias("total"),
                           F.hll_sketch_estimate(sketch).cast("bigint").alias("n_distinct"),
                           F.greatest("tail_last", "head_last").alias("last_ts"))
            .where(F.col("total") > 0))


def approx_distinct_per_window(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE,
                               lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per window: exact readings and an HLL estimate of the distinct values."""
    size_us, _, _ = _steps(size, slide)
    return with_window_bounds(_window_sketches(values, size, slide, lg_k), size_us).select(
        "window_start", "window_end", "total", "n_distinct")


def approx_frequent_values(values: DataFrame, size=DEFAULT_SIZE, slide=DEFAULT_SLIDE, k: float = 5,
                           lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Heavy hitters tested against an HLL estimate of each window's distinct values.

    Window totals and distinct estimates come from the two-sketch unions.
    A value can only pass ``n * n_distinct > k * total`` in a window if, in
    some pane of that window, its share already exceeds ``k / n_distinct``;
    bounding ``n_distinct`` from above gives a
    per-pane test that keeps only locally heavy pane values as candidates.
    The bound used is the number of distinct values in the whole input.
    Candidates are expanded to their windows and counted exactly from the
    pane counts of the same value in the window's two blocks, an equi-join
    with at most (panes per block)^2 pairs per value and block.
    """
    size_us, slide_us, _ = _steps(size, slide)
    windows = _window_sketches(values, size, slide, lg_k)
    panes = pane_counts(values, slide)
    # No window holds more distinct values than the whole input: an exact,
    # cheap bound (distinct values, not readings, are counted).
    d_max = panes.select("measurement").distinct().count() or None
    if d_max is None:
        return with_window_bounds(windows.select("window_us").where(F.lit(False)), size_us).select(
            "window_start", "window_end", F.lit(None).cast("double").alias("measurement"),
            F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("total"),
            F.lit(None).cast("bigint").alias("n_distinct"), F.lit(None).cast("double").alias("frequency"),
            F.lit(None).cast("timestamp").alias("last_ts"))
    pane_totals = panes.groupBy("pane_us").agg(F.sum("n").alias("pane_total"))
    heavy = (panes.join(pane_totals, "pane_us")
             .where(F.col("n") * F.lit(d_max) > F.lit(k) * F.col("pane_total"))
             .select("pane_us", "measurement"))
    candidates = expand_to_windows(heavy, size_us, slide_us).select("window_us", "measurement").distinct()
    block_of_window = F.floor(F.col("window_us") / F.lit(size_us)).cast("long")
    probe = candidates.withColumn("block", F.explode(F.array(block_of_window, block_of_window + 1)))
    owned = panes.withColumn("block", F.floor(F.col("pane_us") / F.lit(size_us)).cast("long"))
    inside = (F.col("pane_us") >= F.col("window_us")) & (F.col("pane_us") < F.col("window_us") + F.lit(size_us))
    counts = (probe.join(owned, ["measurement", "block"]).where(inside)
              .groupBy("window_us", "measurement").agg(F.sum("n").cast("bigint").alias("n")))
    out = (counts.join(windows, "window_us")
           .where(F.col("n") * F.col("n_distinct") > F.lit(k) * F.col("total")))
    return with_window_bounds(out, size_us).select(
        "window_start", "window_end", "measurement", "n", "total", "n_distinct",
        (F.col("n") / F.col("total")).alias("frequency"), "last_ts")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest stored snapshot, one frequency per value from its last stored row."""
    newest = latest_time(snapshots, "snap_time")
    return (snapshots.where(F.col("snap_time") == newest)
            .groupBy("measurement")
            .agg(F.max_by("frequency", "doc_id").alias("frequency"), F.max("snap_time").alias("snap_time")))
