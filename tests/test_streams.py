"""Streams: restart from checkpoints, stream equals batch, lateness bounds."""

import datetime as dt

from pyspark.sql import functions as F

from moteflow.operators import frequent as freq
from moteflow.operators import parse
from moteflow.streaming import live
from moteflow.streaming.ingest import (
    FrequentSettings,
    IngestLayout,
    parse_landed,
    read_output,
    readings_of,
    start_ingest,
)
from moteflow.streaming.topics import start_topic_ingest

SCHEMA = "file_name string, landed_at timestamp, line string"
UTC = dt.timezone.utc


def landed(minutes, value, sensor=1, tag=0):
    t = dt.datetime(2020, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)
    return f"{tag} {t:%Y-%m-%d %H:%M:%S}.000 {sensor}-{tag} {value} 2.70"


def drop(spark, folder, lines):
    rows = [("f", dt.datetime(2020, 3, 1, tzinfo=UTC), line) for line in lines]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Made-up landed lines in three drops; the third holds a row two days late
# and a faulty line.
DROPS = [
    [landed(0, 20.0), landed(1, 20.0), landed(2, 21.0), landed(3, 20.0, 2)],
    [landed(4, 20.0), landed(5, 22.0, 3), "None", landed(6, 20.0, 2, 1)],
    [landed(7, 20.0), landed(-2880, 19.0), "0 2020-03-01 00:08:00.000 1-0  2.70"],
]


def run(spark, landing, layout, outputs, frequent=FrequentSettings()):
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    job = start_ingest(stream, layout, outputs, "available_now", frequent=frequent)
    job.await_all()
    return job


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), IngestLayout(str(tmp_path / "job"))
    settings = FrequentSettings(size="10 minutes", slide="1 minute", k=1)
    outputs = ("readings", "rejects", "timeslots", "frequent")
    drop(spark, landing, DROPS[0])
    run(spark, landing, layout, outputs, settings)
    for lines in DROPS[1:]:
        drop(spark, landing, lines)
        job = run(spark, landing, layout, outputs, settings)
    everything = spark.read.parquet(landing)
    want = parse.tagged_readings(everything, keys=()).collect()
    got = read_output(spark, layout, "readings", "x int").drop("day").collect()
    assert sorted(got) == sorted(want)
    rejects = read_output(spark, layout, "rejects", "x int").collect()
    assert sorted(r.reason for r in rejects) == ["fields", "measurement"]
    slots = read_output(spark, layout, "timeslots", "x int").collect()
    assert len(slots) == sum(1 for r in want if r.sensor_type == 0)
    # Frequent values kept across restarts equal the batch result over all rows.
    values = freq.rounded_values(parse.tagged_readings(everything, keys=())
                                 .where("sensor_type = 0").select("read_time", "measurement"))
    batch = freq.frequent_values(values, "10 minutes", "1 minute", k=1).collect()
    streamed = job.frequent.current(spark).collect()
    assert sorted(batch) == sorted(streamed) and len(batch) > 0


def test_per_batch_frequent_stream_equals_batch(spark, tmp_path):
    landing, layout = str(tmp_path / "landing"), IngestLayout(str(tmp_path / "job"))
    settings = FrequentSettings(size="10 minutes", slide="1 minute", k=1, per_batch=True)
    for lines in DROPS:
        drop(spark, landing, lines)
        job = run(spark, landing, layout, ("frequent",), settings)
    values = freq.rounded_values(parse.tagged_readings(spark.read.parquet(landing), keys=())
                                 .where("sensor_type = 0").select("read_time", "measurement"))
    batch = freq.frequent_values_per_batch(values, "10 minutes", "1 minute", k=1).collect()
    assert sorted(job.frequent.current(spark).collect()) == sorted(batch)


def test_live_daily_stats_survive_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    placed = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "sensor_id long, space_id long")
    space_dim = spark.createDataFrame([(1, 1000, "public"), (2, None, "private")],
                                      "space_id long, municipality int, privacy string")
    log = live.UpsertLog(str(tmp_path / "daily"), ("day", "municipality", "sensor_type"))
    for lines in DROPS:
        drop(spark, landing, lines)
        readings = readings_of(parse_landed(spark.readStream.schema(SCHEMA).parquet(landing)))
        live.start_update_log(live.daily_stats(readings, placed, space_dim), log,
                              str(tmp_path / "checkpoint"), "available_now").awaitTermination()
    got = {(str(r.day), r.municipality, r.sensor_type): (r.n, r.min_value, r.max_value)
           for r in live.daily_stats_table(log, spark).collect()}
    # Sensors 1 and 2 sit in space 1 (1000); sensor 3's space has no municipality.
    assert got == {("2020-03-01", 1000, 0): (6, 20.0, 21.0), ("2020-03-01", 1000, 1): (1, 20.0, 20.0),
                   ("2020-02-28", 1000, 0): (1, 19.0, 19.0)}


def test_watermark_drops_rows_later_than_the_bound(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out_path, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    batches = [
        [landed(0, 20.0), landed(0, 20.0), landed(1, 21.0)],
        [landed(30, 20.0)],
        [landed(2, 20.0), landed(61, 25.0)],
        [landed(120, 25.0)],
    ]
    for lines in batches:
        drop(spark, landing, lines)
        readings = readings_of(parse_landed(spark.readStream.schema(SCHEMA).parquet(landing)))
        stream = live.frequent_watermarked(readings, "5 minutes", "10 minutes", "5 minutes", k=1)
        (stream.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start().awaitTermination())
    rows = spark.read.parquet(out_path).collect()
    first = [r for r in rows if r.window_start == dt.datetime(2020, 3, 1, 0, 0)]
    # The row at minute 2 arrived after the watermark passed minute 25: dropped.
    assert [(r.measurement, r.n, r.total) for r in first] == [(20.0, 2, 3)]
    assert len({(r.window_start, r.measurement) for r in rows}) == len(rows)


def test_topic_records_stream(spark, tmp_path):
    src = str(tmp_path / "records")
    rows = [("0", 0, 0, bytearray(b"2020-03-01 00:00:00.000 1-0 18.25 2.70")),
            ("0", 0, 1, bytearray(b"2020-03-01 00:00:00.000 1-1 18.25 2.70")),
            ("1", 0, 0, bytearray(b"2020-03-01 00:01:00.000 4-1 40.0 2.70"))]
    schema = "topic string, partition int, offset long, value binary"
    spark.createDataFrame(rows, schema).write.parquet(src)
    readings, rejects = str(tmp_path / "readings"), str(tmp_path / "rejects")
    for q in start_topic_ingest(spark.readStream.schema(schema).parquet(src), readings, rejects,
                                str(tmp_path / "ckpt"), "available_now"):
        q.awaitTermination()
    got = sorted((r.topic, r.offset) for r in spark.read.parquet(readings).collect())
    assert got == [("0", 0), ("1", 0)]
    assert [r.reason for r in spark.read.parquet(rejects).collect()] == ["mismatch"]
    assert spark.read.parquet(readings).where(F.col("day").isNotNull()).count() == 2


def test_topic_landing_per_type_through_a_restart(spark, tmp_path):
    from moteflow.streaming.topics import start_landing
    src = str(tmp_path / "records")
    schema = "topic string, partition int, offset long, value binary"
    first = [("0", 0, 0, bytearray(b"2020-03-01 00:00:00.000 1-0 18.25 2.70 extra")),
             ("1", 0, 0, bytearray(b"2020-03-01 00:00:01.000 1-1 40.0 2.70")),
             ("1", 0, 1, bytearray(b"short line"))]
    second = [("0", 0, 1, bytearray(b"2020-03-01 00:00:02.000 2-0 18.5 2.70")),
              ("7", 0, 0, bytearray(b"2020-03-01 00:00:02.000 2-7 18.5 2.70"))]
    landing, faulty, ckpt = str(tmp_path / "landing"), str(tmp_path / "faulty"), str(tmp_path / "ckpt")
    for rows in (first, second):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        for q in start_landing(spark.readStream.schema(schema).parquet(src), landing, faulty, ckpt, "available_now"):
            q.awaitTermination()
    landed = sorted((str(r.sensor_type), r.value) for r in spark.read.text(landing).collect())
    assert landed == [("0", "0 2020-03-01 00:00:00.000 1-0 18.25 2.70"),
                      ("0", "0 2020-03-01 00:00:02.000 2-0 18.5 2.70"),
                      ("1", "1 2020-03-01 00:00:01.000 1-1 40.0 2.70")]
    assert [(r.topic, r.offset) for r in spark.read.parquet(faulty).collect()] == [("1", 1)]


def test_landing_returns_what_the_stream_wrote(spark, small_dir, tmp_path):
    from moteflow.plans.streams import topic_consume_land

    out = tmp_path / "out"
    found = topic_consume_land(spark, small_dir, str(out))
    assert found.count() > 0 and all(f"{out}/consumed/" in f for f in found.inputFiles())
    assert topic_consume_land(spark, small_dir, str(out)).count() == found.count()
