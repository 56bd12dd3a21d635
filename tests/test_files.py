"""File sources and sinks round trips."""

import os

from moteflow.operators import places
from moteflow.plans import feed as feed_jobs
from moteflow.plans import reports
from moteflow.sources import files, sinks
from tables import LOCATIONS, REGISTRY, write


def test_location_files_round_trip(spark, tmp_path):
    folder = tmp_path / "locations"
    folder.mkdir()
    # Made-up location files, one per space, with a header and a carriage return.
    (folder / "space_0000000001.txt").write_text("1 10.5 3\n2 11 4\r\n# header\n")
    (folder / "space_0000000002.txt").write_text("3 1 1\n1 0 0\n")
    lines = files.location_files(spark, str(tmp_path / "locations"))
    assert {r.file_name for r in lines.collect()} == {"locations/space_0000000001.txt",
                                                     "locations/space_0000000002.txt"}
    placed = {r.sensor_id: r.space_id for r in places.placements(lines).collect()}
    assert placed == {1: 1, 2: 1, 3: 2}
    assert [r.reason for r in places.faulty_locations(lines).collect()] == ["fields"]
    problems = {r.sensor_id: (r.n_lines, r.problem) for r in places.dispatch_audit(lines, 5).collect()}
    assert problems == {1: (2, "repeated"), 4: (0, "unplaced"), 5: (0, "unplaced")}
    assert {r.sensor_id: r.problem for r in places.dispatch_audit(lines, 2).collect()} == {1: "repeated", 3: "range"}


def test_dimension_load_writes_every_output(spark, tmp_path):
    d = str(tmp_path / "in")
    write(spark, d, "mote_locations", [("locations/space_0000000001.txt", "1 10.5 3"),
                                       ("locations/space_0000000002.txt", "1 2 2"),
                                       ("locations/space_0000000002.txt", "oops")], LOCATIONS)
    write(spark, d, "space_registry", [(1, 1000, "Public ")], REGISTRY)
    out = str(tmp_path / "dims")
    listing = reports.space_dimension_load(spark, d, out)
    assert [tuple(r) for r in listing.collect()] == [(1, 1, 10.5, 3.0, 1000, "public")]
    assert spark.read.text(f"{out}/listing").collect()[0].value == "1 1 10.5 3.0 1000 public"
    assert spark.read.parquet(f"{out}/faulty_lines").count() == 1
    assert spark.read.parquet(f"{out}/duplicates").collect()[0].n_spaces == 2


def test_sorted_feed_file_is_in_seq_order(spark, tmp_path, small_dir):
    out = str(tmp_path / "sorted")
    kept = feed_jobs.feed_sort_clean(spark, small_dir, out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(out, p)) as fh:
            text.extend(fh.read().splitlines())
    want = [r.line for r in kept.orderBy("seq").collect()]
    assert text == want and len(parts) >= 1


def test_topic_records_keep_seq_order(spark, tmp_path, small_dir):
    out = str(tmp_path / "topics")
    feed_jobs.feed_publish_topics(spark, small_dir, out)
    for topic in ("0", "1", "2", "3"):
        seqs = [r.seq for r in spark.read.parquet(f"{out}/topic={topic}").collect()]
        assert seqs == sorted(seqs) and seqs


def test_sinks_export(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 0.5, 1.0, None, None)],
                               "space_id long, sensor_id long, x double, y double, municipality int, privacy string")
    sinks.write_listing(df, str(tmp_path / "l"))
    assert spark.read.text(str(tmp_path / "l")).first().value == "1 2 0.5 1.0  "


def test_small_text_files_are_whole_and_replaced(spark, tmp_path):
    rows = [(f"gate-{i % 2}/file-{i % 5}.txt", 100 - i, f"line {i}\r") for i in range(100)] + [(None, 0, "of no file")]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        for _ in range(2):
            sinks.write_text_files(spark.createDataFrame(rows, "path string, at int, line string"), str(tmp_path), "at")
    finally:
        spark.conf.set(key, before)
    found = {str(p.relative_to(tmp_path)): p.read_bytes().decode().split("\n")[:-1] for p in tmp_path.rglob("*") if p.is_file()}
    assert found == {name: [line for n, _, line in reversed(rows) if n == name] for name, _, _ in rows if name}
