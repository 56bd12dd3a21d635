"""The landing folder as a stream, single blocks of the frequent-value history, outages, repairs and the whole route."""

import datetime as dt
import time

from pyspark.sql import functions as F

from moteflow.operators import frequent as freq
from moteflow.operators import parse, readings
from moteflow.plans import reports
from moteflow.plans.route import raw_file_to_report
from moteflow.plans.streams import landing_folder_ingest
from moteflow.sources.files import landing_stream, raw_lines
from moteflow.streaming.history import BlockTable
from moteflow.streaming.ingest import FrequentSettings, FrequentUpdater, IngestLayout, start_ingest
from tables import LOCATIONS, REGISTRY, STORED, stored_rows, ts, write


def line(minute, value, sensor=1, tag=0):
    at = dt.datetime(2020, 3, 1) + dt.timedelta(minutes=minute)
    return f"{tag} {at:%Y-%m-%d %H:%M:%S}.000 {sensor}-{tag} {value} 2.70"


def land(folder, name, lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())


def test_folder_stream_is_stopped_in_the_middle_and_resumed(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "job")
    # Made-up landed files, with a carriage return in mid-line, a faulty line and repeats.
    files = {f"gw{i % 2}/sensor_type-0_{i}.tmp": [line(i, 20.5), line(i, 20.5), line(i, 19, 2) + "\r", "None", f"0 a\r{i}"] for i in range(6)}
    for name in list(files)[:4]:
        land(landing, name, files[name])
    lines = landing_stream(spark, str(landing), max_files_per_trigger=1)
    job = start_ingest(lines, IngestLayout(out), ("readings", "rejects"), "1 second", keys=("file_name",))
    while not all(query.lastProgress and query.lastProgress["batchId"] >= 0 for query in job.queries):
        time.sleep(0.1)
    job.stop()
    for name in list(files)[4:]:
        land(landing, name, files[name])
    rows = landing_folder_ingest(spark, str(landing), out).collect()
    assert sorted((r.file_name, r.sensor_id) for r in rows) == sorted((name, s) for name in files for s in (1, 1, 2))
    rejects = spark.read.parquet(f"{out}/tables/rejects").collect()
    assert sorted((r.file_name, r.line, r.reason) for r in rejects) == sorted(
        (name, text, "fields") for name, texts in files.items() for text in texts[3:])


def test_lines_of_split_files_are_numbered_in_order(spark, tmp_path):
    texts = [f"line {i} " + "x" * (i % 50) for i in range(20_000)]
    land(tmp_path, "raw/a.txt", texts[:15_000])
    land(tmp_path, "raw/b.txt", texts[15_000:])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = raw_lines(spark, str(tmp_path / "raw")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in sorted(rows)] == texts and sorted(r.line_no for r in rows) == list(range(1, 20_001))


def test_history_opens_one_version_of_each_touched_block(spark, tmp_path):
    settings = FrequentSettings(size="10 minutes", slide="1 minute", k=1)
    updater = FrequentUpdater(str(tmp_path / "state"), settings)
    start, rows = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc), []
    for batch_id in range(14):
        # Each micro-batch brings readings of its own day, and one of the first day, ever later.
        new = [(start + dt.timedelta(days=batch_id % 3, minutes=m), 0, 20.0 + m % 3 % 2) for m in range(5)] + [
            (start + dt.timedelta(minutes=batch_id), 0, 20.0)]
        rows += new
        updater(spark.createDataFrame(new, "read_time timestamp, sensor_type int, measurement double"), batch_id)
    files = updater.panes.read(spark).inputFiles()
    assert len(files) == 3 and len(list((tmp_path / "state/panes/data").glob("*/block=*"))) < 14 * 2
    # A micro-batch that runs again changes nothing.
    updater(spark.createDataFrame(new, "read_time timestamp, sensor_type int, measurement double"), 13)
    values = spark.createDataFrame(rows, "read_time timestamp, sensor_type int, measurement double").drop("sensor_type")
    expected = freq.frequent_values(values, "10 minutes", "1 minute", k=1).collect()
    assert sorted(updater.current(spark).collect()) == sorted(expected) and expected


def test_emptied_blocks_are_forgotten(spark, tmp_path):
    table = BlockTable(str(tmp_path / "table"))
    rows = spark.createDataFrame([(1, 5), (2, 6)], "block long, x long")
    assert table.read(spark) is None
    table.replace(rows, [1, 2], 0, "x")
    table.replace(rows.where("block = 3"), [1], 1, "x")
    assert [r.x for r in table.read(spark).collect()] == [6] and table.read(spark, [1]) is None
    assert sorted(r.x for r in table.read(spark, before=1).collect()) == [5, 6]


def test_outages_across_block_borders(spark):
    hours = {1: [0, 23.9, 24, 48, 72.5, 73], 2: [-30, -5.9, 100], 3: [99], 4: [0, 24.0001]}
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, start + dt.timedelta(hours=h)) for s, found in hours.items() for h in found for _ in range(2)]
    found = readings.outages(spark.createDataFrame(rows, "sensor_id long, read_time timestamp"), F.timestamp_micros(F.lit(100 * 3600 * 1_000_000)))
    zone = dt.timezone.utc
    got = {(r.sensor_id, *(None if t is None else round((t.astimezone(zone) - start).total_seconds() / 3600, 4) for t in (r.silent_from, r.silent_to)))
           for r in found.collect()}
    assert got == {(1, 48.0, 72.5), (1, 73.0, None), (2, -30.0, -5.9), (2, -5.9, 100.0), (4, 0.0, 24.0001), (4, 24.0001, None)}


def test_second_repair_removes_nothing(spark, tmp_path):
    rows = stored_rows([("2020-03-01 00:00:00", "1-0", 20.0)] * 3 + [("2020-03-02 00:00:00", "1-0", float("nan"))] * 2
                       + [("2020-03-02 00:00:00", "1-0", None), ("2020-03-02 00:00:00", " 1-0", 0.0), ("2020-03-02 00:00:00", " 1-0", -0.0)])
    write(spark, str(tmp_path / "in"), "stored_readings", rows, STORED)
    first = reports.readings_repair(spark, str(tmp_path / "in"), str(tmp_path / "out/stored_readings.parquet"))
    assert sorted((r.doc_id[-1], r.n_copies) for r in first.collect()) == [("0", 3), ("3", 2), ("5", 1), ("6", 2)]
    again = reports.readings_repair(spark, str(tmp_path / "out"), str(tmp_path / "again"))
    assert sorted((r.doc_id[-1], r.n_copies) for r in again.collect()) == [("0", 1), ("3", 1), ("5", 1), ("6", 1)]


def test_every_raw_line_ends_as_one_reading_or_reject(spark, tmp_path):
    good = [line(i, 20 + i, i % 2 + 1, i % 4)[2:] for i in range(40)]
    faulty = ["", "2020-03-01 25:00:00.0 1-0 1 1", "2020-03-01 00:00:00.0 1-99999999999999999999 1 1"]
    land(tmp_path, "raw.txt", good + good[:3] + faulty)
    write(spark, str(tmp_path), "mote_locations", [("locations/space_0000000001.txt", "1 1 1"), ("locations/space_0000000002.txt", "2 1 1")], LOCATIONS)
    write(spark, str(tmp_path), "space_registry", [(1, 1000, "public"), (2, 1030, "private")], REGISTRY)
    report = raw_file_to_report(spark, str(tmp_path / "raw.txt"), str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.sensor_type, r.municipality, r.n) for r in report.collect()) == [(0, 1000, 11), (1, 1030, 11), (2, 1000, 11), (3, 1030, 10)]
    rejects = spark.read.parquet(str(tmp_path / "out/rejects")).collect()
    assert [(r.line_no, r.reason) for r in sorted(rejects)] == [(44, "fields"), (45, "time"), (46, "type")]


def test_approximate_windows_take_very_large_values(spark):
    rows = [(ts("2020-03-01 00:00:00"), v) for v in (1e20, 1e20, 1.0, 0.0, -0.0)]
    values = spark.createDataFrame(rows, "read_time timestamp, measurement double")
    found = freq.approx_distinct_per_window(values, "1 minute", "1 minute").collect()
    assert [(r.total, r.n_distinct) for r in found] == [(5, 3)]
    assert {r.measurement for r in freq.approx_frequent_values(values, "1 minute", "1 minute", k=1).collect()} >= {1e20}
    assert {r.bucket for r in freq.frequent_ranges(values, k=0).collect()} == {1e20, 1.0, 0.0}
