"""Line and record parsing: the checks, their order and the parsed values."""

import datetime as dt

from pyspark.sql import functions as F

from moteflow.operators import parse

UTC = dt.timezone.utc

# Made-up raw lines covering each fault and boundary the parser must handle.
RAW = [
    (1, "2020-03-01 00:00:00.000 1-0 18.25 2.70"),
    (2, "2020-03-01 00:15:00.000 1-0 19.45 2.70"),
    (3, "2020-03-01 00:15:00.001 10-0 19.5 2.69"),
    (4, "2020-03-01 00:20:00. 23-0 21.0 2.68"),
    (5, "2020-03-01 00:21:00.5 10-1 40.25 2.69"),
    (6, "2020-03-01 00:22:00.500 10-0  2.69"),
    (7, "2020-03-01 00:23:00.500 99-0 25.0 2.60"),
    (8, "2020-03-01 25:00:00.000 1-0 18.0 2.70"),
    (9, "2020-03-01 00:24:00.000 1-0 18.0"),
    (10, "2020-03-01 00:25:00.000 7 18.0 2.70"),
    (11, "2020-03-01 00:26:00.000 7-9 18.0 2.70"),
    (12, "2020-03-01 00:27:00.000 7-0 nan 2.70"),
    (13, "2020-03-01 00:28:00.000 7-0 1e400 2.70"),
    (14, "2020-03-01 00:29:00.000 7-0 18.0 ?"),
    (15, "2020-03-01 00:30:00 7-0 18.0 2.70"),
    (16, "  2020-03-01 00:31:00.123456 7-0 18.0 2.70 \r"),
    (17, "2020-03-01 00:32:00.1234567 7-0 18.0 2.70"),
    (18, "2020-02-30 00:00:00.1 7-0 18.0 2.70"),
    (19, "2020-03-01 00:33:00.1 7-0 18.0 2.70 éß"),
    (20, "2020-03-01 00:34:00.1 7-0 - 2.70"),
]
REASONS = {6: "measurement", 8: "time", 9: "fields", 10: "key", 11: "type", 12: "measurement",
           13: "measurement", 14: "voltage", 15: "time", 17: "time", 18: "time", 19: "fields", 20: "measurement"}


def test_raw_lines_partition_into_readings_and_rejects(spark):
    raw = spark.createDataFrame(RAW, "line_no long, line string")
    good = {r.line_no: r for r in parse.raw_readings(raw).collect()}
    bad = {r.line_no: r.reason for r in parse.raw_rejects(raw).collect()}
    assert bad == REASONS
    assert set(good) | set(bad) == {n for n, _ in RAW} and not set(good) & set(bad)
    assert good[4].read_time == dt.datetime(2020, 3, 1, 0, 20)
    assert good[5].read_time == dt.datetime(2020, 3, 1, 0, 21, 0, 500000)
    assert good[16].read_time == dt.datetime(2020, 3, 1, 0, 31, 0, 123456)
    assert (good[5].sensor_id, good[5].sensor_type, good[5].measurement, good[5].voltage) == (10, 1, 40.25, 2.69)


def test_time_is_read_as_utc_whatever_the_session_zone(spark):
    raw = spark.createDataFrame([(1, "2020-03-01 00:00:00.5 1-0 18.25 2.70")], "line_no long, line string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = parse.raw_readings(raw).select(F.unix_micros("read_time")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2020, 3, 1, tzinfo=UTC).timestamp()) * 1_000_000 + 500_000


# Made-up landed lines: tagged, eight-field, 'None', mismatching tag.
TAGGED = [
    ("f1", "0 2020-03-01 00:00:00.000 1-0 18.25 2.70"),
    ("f1", "0 2020-03-01 00:00:00.000 1-0 18.25 2.70 1040 public"),
    ("f1", "None"),
    ("f1", "1 2020-03-01 00:00:00.000 1-0 18.25 2.70"),
    ("f1", "7 2020-03-01 00:00:00.000 1-7 18.25 2.70"),
    ("f1", "x 2020-03-01 00:00:00.000 1-0 18.25 2.70"),
    ("f2", "2 2020-03-01 00:00:00. 5-2 100 2.70"),
    ("f2", "2 2020-03-01 00:00:00. 5-2 100 2.70"),
]


def test_tagged_lines_strict_and_with_extra_fields(spark):
    landed = spark.createDataFrame(TAGGED, "file_name string, line string")
    reasons = sorted(r.reason for r in parse.tagged_rejects(landed).collect())
    assert reasons == ["fields", "fields", "mismatch", "tag", "tag"]
    assert parse.tagged_readings(landed).count() == 3
    extra = parse.tagged_readings(landed, allow_extra_fields=True).count()
    assert extra == 4


def test_topic_records(spark):
    rows = [
        ("0", 0, 0, bytearray(b"2020-03-01 00:00:00.000 1-0 18.25 2.70")),
        ("1", 0, 0, bytearray(b"2020-03-01 00:00:00.000 1-0 18.25 2.70")),
        # Made-up record whose bytes are not valid UTF-8.
        ("0", 0, 1, bytearray(b"2020-03-01 00:00:00.000 1-0 18.\xff5 2.70")),
        ("0", 0, 2, bytearray(b"2020-03-01 00:00:00.000 1-0 18.25")),
        ("2", 0, 0, bytearray(b"2020-03-01 00:00:00.000 3-2 120 2.70 extra")),
    ]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    reasons = {(r.topic, r.offset): r.reason for r in parse.topic_rejects(records).collect()}
    assert reasons == {("1", 0): "mismatch", ("0", 1): "encoding", ("0", 2): "fields", ("2", 0): "fields"}
    assert [(r.topic, r.offset) for r in parse.topic_readings(records).collect()] == [("0", 0)]
