"""Order statistics of large groups, and jobs that are stopped, resumed or repeated."""

import datetime as dt
import random

import pytest

from moteflow.operators import health
from moteflow.operators.ranks import order_statistics
from moteflow.plans import streams, upkeep
from tables import LOCATIONS, STORED, stored_rows, ts, write

LANDED = "file_name string, landed_at timestamp, line string"


def test_order_statistics_of_one_large_group(spark):
    """One group holds most rows and lies in several partitions; values repeat, and some are null."""
    rng = random.Random(5)
    rows = [("large", float(rng.randrange(3000))) for _ in range(20000)] + [("even", v) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [("one", -7.5), ("large", None), (None, 1.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    percents = {"p1": 1, "p50": 50, "p95": 95, "top": 100}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.g: r for r in order_statistics(df, ("g",), "v", percents).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(got) == {"large", "even", "one"}
    for group, row in got.items():
        values = sorted(v for g, v in rows if g == group and v is not None)
        assert row.n == len(values)
        for name, percent in percents.items():
            assert row[name] == values[-(-percent * len(values) // 100) - 1], (group, name)


def test_order_statistics_of_no_rows(spark):
    assert order_statistics(spark.createDataFrame([], "g int, v long"), ("g",), "v", {"median": 50}).count() == 0


def test_bias_leaves_a_sensor_out_of_its_own_comparison(spark):
    """Made-up hourly means 20, 21 and 25 in one space, one of them beside a huge faulty value in the next hour."""
    rows = [(1, ts("2020-03-01 10:05:00"), 20.0), (2, ts("2020-03-01 10:10:00"), 20.5), (2, ts("2020-03-01 10:50:00"), 21.5),
            (3, ts("2020-03-01 10:59:59"), 25.0), (4, ts("2020-03-01 10:00:00"), 30.0),
            (1, ts("2020-03-01 11:00:00"), 1e20), (2, ts("2020-03-01 11:00:00"), 20.0), (3, ts("2020-03-01 11:00:00"), 21.0)]
    temperatures = spark.createDataFrame(rows, "sensor_id long, read_time timestamp, measurement double")
    placed = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 8)], "sensor_id long, space_id long")
    got = {r.sensor_id: (r.space_id, r.n_hours, r.bias) for r in health.bias(temperatures, placed).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == (7, 2, -3.0) and got[2][2] == pytest.approx(-5e19) and got[3][2] == pytest.approx(-5e19)


def test_occupancy_across_hours(spark, tmp_path):
    """Made-up readings: movement at 09:30, stillness from 10:00 on, temperatures before and after each bound."""
    rows = [("2020-03-01 09:30:00", "2-3", 1.0), ("2020-03-01 10:00:00", "2-3", 0.0), ("2020-03-01 09:29:00", "1-0", 21.0),
            ("2020-03-01 10:29:59", "1-0", 21.0), ("2020-03-01 10:30:00", "1-0", 19.5), ("2020-03-01 10:59:59", "1-0", 19.25),
            ("2020-03-01 11:00:00", "1-0", 21.0), ("2020-03-01 10:40:00", "9-0", 21.0)]
    write(spark, tmp_path, "stored_readings", stored_rows(rows), STORED)
    write(spark, tmp_path, "mote_locations", [("space_5.txt", "1 1 1"), ("space_5.txt", "2 1 1")], LOCATIONS)
    assert [tuple(r) for r in upkeep.heated_empty_spaces(spark, str(tmp_path)).collect()] == [(5, 3, 2, 1)]


def test_repeated_backfill_adds_nothing(spark, tmp_path):
    """The second load of a made-up feed finds everything stored; a longer feed adds only its new line."""
    feed = [(1, "2020-03-01 00:00:00.0 1-0 20.1 2.7"), (2, "2020-03-01 00:01:00.0 1-0 -0.0 2.7"), (3, "None"),
            (4, "2020-03-01 00:00:00.0 01-0 20.1 2.70"), (5, "2020-03-01 00:02:00.0 1-0 20.1 2.7")]
    stored = stored_rows([("2020-03-01 00:01:00", "001-0", 0.0), ("2020-03-01 00:02:00", "1-0", float("nan"))])
    write(spark, tmp_path, "stored_readings", stored, STORED)
    write(spark, tmp_path, "raw_feed", feed[:4], "line_no long, line string")
    out = str(tmp_path / "out")

    def load():
        return sorted(r.line_no for r in upkeep.readings_backfill(spark, str(tmp_path), out).collect())

    assert load() == [1]
    assert load() == []
    write(spark, tmp_path, "raw_feed", feed, "line_no long, line string")
    assert load() == [5]
    assert spark.read.parquet(f"{out}/readings").count() == 2
    assert [r.line_no for r in spark.read.parquet(f"{out}/rejects").collect()] == [3]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(f"{folder}/landed_lines.parquet")


def _line(minute, value, sensor=1):
    return f"0 2020-03-01 00:{minute:02}:00.0 {sensor}-0 {value} 2.7"


# Made-up lines in two drops; the second repeats a line, is partly late, and holds a reading dated ahead of its landing.
LANDED_AT = ts("2020-03-01 00:30:00")
FIRST = [("a", LANDED_AT, _line(10, 20.0)), ("a", LANDED_AT, _line(10, 20.0)), ("a", LANDED_AT, "None"), ("b", LANDED_AT, _line(5, 18.0, 2))]
SECOND = [("a", LANDED_AT, _line(10, 20.0)), ("a", LANDED_AT, _line(9, 25.0)), ("c", LANDED_AT, "None"),
          ("b", LANDED_AT, _line(59, 30.0, 2)), ("b", LANDED_AT + dt.timedelta(minutes=1), _line(6, 19.0, 2))]


def test_file_ledger_across_a_restart(spark, tmp_path):
    out = str(tmp_path / "out")
    for rows in (FIRST, SECOND):
        _land(spark, tmp_path, rows)
        ledger = {r.file_name: tuple(r)[1:] for r in streams.landing_file_ledger(spark, str(tmp_path), out).collect()}
    assert ledger == {"a": (5, 4, 1, 2), "b": (3, 3, 0, 0), "c": (1, 0, 1, 0)}
    batches = spark.read.parquet(f"{out}/ledger/batches").orderBy("batch_id").collect()
    assert [(r.lines, r.n_readings, r.n_rejects) for r in batches] == [(4, 3, 1), (5, 4, 1)]


def test_sensor_status_never_goes_back(spark, tmp_path):
    out = str(tmp_path / "out")
    for rows in (FIRST, SECOND):
        _land(spark, tmp_path, rows)
        status = {r.sensor_id: (r.read_time.minute, r.measurement) for r in streams.live_sensor_status(spark, str(tmp_path), out).collect()}
    assert status == {1: (10, 20.0), 2: (6, 19.0)}
