"""Cleaning, numbering, routing and anchored replay batches of the feed."""

import datetime as dt
import random

from pyspark.sql import functions as F

from moteflow.operators import feed
from moteflow.sources.sinks import write_sorted_lines

UTC = dt.timezone.utc


def test_number_in_order_is_a_dense_global_position(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(7)
    got = {r.id: r.seq for r in feed.number_in_order(df, "k", "id").collect()}
    want = {i: pos + 1 for pos, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def lines_at(spark, seconds):
    base = dt.datetime(2020, 3, 1, tzinfo=UTC)
    rows = [(i + 1, base + dt.timedelta(seconds=s), i + 1) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "line_no long, read_time timestamp, seq long")


def test_anchored_batches(spark):
    out = feed.replay_batches(lines_at(spark, [0, 10, 30, 31, 61, 62, 200]), "30 seconds").collect()
    got = {r.line_no: r.batch_no for r in out}
    assert got == {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 4}


def brute_batches(times, span):
    out, anchor, batch = [], None, 0
    for t in times:
        if anchor is None or t > anchor + span:
            anchor, batch = t, batch + 1
        out.append((batch, anchor))
    return out


def test_anchored_batches_match_a_sequential_scan(spark):
    rng = random.Random(5)
    times, t = [], 0.0
    for _ in range(800):
        t += rng.choice([0.0, 0.5, 3.0, 11.0, 29.0, 30.0, 45.0])
        times.append(round(t, 3))
    out = feed.replay_batches(lines_at(spark, times), "30 seconds").collect()
    got = sorted((r.line_no, r.batch_no) for r in out)
    want = brute_batches(times, 30.0)
    assert [b for _, b in got] == [b for b, _ in want]


def test_dense_feed_without_gaps_matches_a_sequential_scan(spark):
    rng = random.Random(6)
    times, t = [], -7000.0
    for _ in range(6000):
        t += rng.choice([0.0, 0.25, 1.5, 7.0])
        times.append(t)
    out = feed.replay_batches(lines_at(spark, times), "30 seconds").collect()
    base = dt.datetime(2020, 3, 1, tzinfo=UTC)
    got = [(r.batch_no, (r.batch_start.astimezone(UTC) - base).total_seconds()) for r in sorted(out, key=lambda r: r.line_no)]
    assert got == brute_batches(times, 30.0)


def test_sort_clean_and_publish(spark):
    # Made-up raw lines out of time order, one faulty and one repeated.
    raw = spark.createDataFrame([
        (1, "2020-03-01 00:00:10.0 1-0 18.0 2.7"),
        (2, "2020-03-01 00:00:05.0 2-1 40.0 2.7 \r"),
        (3, "2020-03-01 00:00:05.0 2-1 40.0 2.7"),
        (4, "2020-03-01 00:00:01 2-1 40.0 2.7"),
    ], "line_no long, line string")
    cleaned = {r.line_no: (r.seq, r.line) for r in feed.sort_clean(raw).collect()}
    assert cleaned == {2: (1, "2020-03-01 00:00:05.0 2-1 40.0 2.7"),
                       3: (2, "2020-03-01 00:00:05.0 2-1 40.0 2.7"),
                       1: (3, "2020-03-01 00:00:10.0 1-0 18.0 2.7")}
    topics = {r.line_no: (r.topic, bytes(r.value)) for r in feed.publish_records(feed.sort_clean(raw)).collect()}
    assert topics[1] == ("0", b"2020-03-01 00:00:10.0 1-0 18.0 2.7") and topics[2][0] == "1"


def test_consume_tags_and_truncates(spark):
    rows = [("0", 0, 0, bytearray(b"a b c d e f g")), ("1", 0, 1, bytearray(b"a b c")),
            ("5", 0, 0, bytearray(b"a b c d e")), ("2", 0, 2, bytearray(b"a b c d \xff"))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {(r.topic, r.offset): r.line for r in feed.consume_records(records).collect()}
    assert got == {("0", 0): "0 a b c d e", ("1", 1): None, ("2", 2): None}


def test_sorted_files_hold_the_feed_in_order(spark, tmp_path):
    """Part files in name order, made-up lines spread over several partitions."""
    rows = [(i, f"2020-03-01 00:{i * 7 % 60:02}:{i % 60:02}.000 {i}-0 20.5 2.7") for i in range(1, 400)]
    raw = spark.createDataFrame(rows, "line_no long, line string").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted_lines(feed.sort_clean(raw), str(tmp_path / "sorted"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "sorted").glob("part-*"))
    written = [line for f in files for line in f.read_text().splitlines()]
    assert len(files) > 1
    assert written == [line for _, line in sorted(rows, key=lambda r: (r[1].split(" ")[1], r[0]))]
