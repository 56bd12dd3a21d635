"""Physical-plan properties: JVM-only hot paths, pushed filters, no single-partition steps."""

import pytest

from moteflow.operators import parse
from moteflow.plans import feed, reports
from moteflow.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    reports.report_stats_space, reports.report_stats_municipality, reports.report_stats_city,
    reports.report_stats_rounded, reports.stats_all_presets, reports.stats_type_overview,
    reports.report_slots_space, reports.report_slots_municipality, reports.report_slots_city,
    reports.slots_both_privacy, reports.slot_grid, reports.readings_enriched,
    reports.unplaced_sensor_readings, reports.window_value_counts, reports.window_distinct_values,
    reports.frequent_values, reports.frequent_values_per_batch, reports.approx_distinct_values_per_window,
    feed.parse_raw_lines, feed.reject_tagged_lines, feed.parse_topic_records,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(text: str) -> list[str]:
    """The operator under each single-partition exchange."""
    lines = text.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_and_no_single_partition(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    # Only a global aggregate may gather rows into one partition, and then
    # only its partial results: one row per input partition.
    for child in single_partition_inputs(text):
        assert "HashAggregate(keys=[]" in child and "partial_" in child, child


@pytest.mark.parametrize("job", [reports.report_stats_municipality, reports.report_slots_municipality,
                                 reports.stats_type_overview])
def test_period_and_type_filters_reach_the_scan(spark, small_dir, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan(job(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in text.splitlines() if "stored_readings" in line)
    assert "GreaterThan(read_time," in scan
    assert "ReadSchema: struct<sensor_type:int,read_time:timestamp,sensor_key:string,measurement:float>" in scan


def test_scans_read_only_the_columns_used(spark, small_dir):
    text = plan(reports.report_stats_city(spark, small_dir))
    assert "voltage" not in text and "doc_id" not in text


def test_readings_and_rejects_partition_every_input(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = tables.raw_feed(spark, folder)
        assert parse.raw_readings(raw).count() + parse.raw_rejects(raw).count() == raw.count()
        landed = tables.landed_lines(spark, folder)
        for extra in (False, True):
            assert (parse.tagged_readings(landed, extra).count() + parse.tagged_rejects(landed, extra).count()
                    == landed.count())
        records = tables.topic_feed(spark, folder)
        assert parse.topic_readings(records).count() + parse.topic_rejects(records).count() == records.count()
