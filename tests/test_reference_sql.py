"""Every exact job against its reference SQL, on the smallest tables and the odd ones."""

import os

import pytest

from compare import assert_same_rows, duck_connection
from moteflow.plans import feed, reports, streams, upkeep
from moteflow.plans import reference_sql as sql

DATA_DIR = os.environ["TEST_DATA_DIR"]

JOBS = [
    (feed.feed_sort_clean, sql.FEED_SORT_CLEAN),
    (feed.feed_publish_topics, sql.FEED_PUBLISH_TOPICS),
    (feed.feed_replay_batches, sql.FEED_REPLAY_BATCHES),
    (streams.topic_consume_land, sql.TOPIC_CONSUME_LAND),
    (streams.topic_landing_files, sql.TOPIC_LANDING_FILES),
    (feed.parse_raw_lines, sql.PARSE_RAW_LINES),
    (feed.reject_raw_lines, sql.REJECT_RAW_LINES),
    (feed.parse_tagged_lines, sql.PARSE_TAGGED_LINES),
    (feed.reject_tagged_lines, sql.REJECT_TAGGED_LINES),
    (feed.parse_topic_records, sql.PARSE_TOPIC_RECORDS),
    (feed.topic_record_rejects, sql.TOPIC_RECORD_REJECTS),
    (reports.space_dimension_load, sql.SPACE_DIMENSION_LOAD),
    (reports.faulty_location_lines, sql.FAULTY_LOCATION_LINES),
    (reports.duplicate_placements, sql.DUPLICATE_PLACEMENTS),
    (reports.unregistered_spaces, sql.UNREGISTERED_SPACES),
    (reports.assign_spaces_by_hash, sql.ASSIGN_SPACES_BY_HASH),
    (reports.unplaced_sensor_readings, sql.UNPLACED_SENSOR_READINGS),
    (reports.readings_enriched, sql.READINGS_ENRICHED),
    (reports.slot_of_reading, sql.SLOT_OF_READING),
    (reports.rounded_measurements, sql.ROUNDED_MEASUREMENTS),
    (reports.report_stats_space, sql.REPORT_STATS_SPACE),
    (reports.report_stats_municipality, sql.REPORT_STATS_MUNICIPALITY),
    (reports.report_stats_city, sql.REPORT_STATS_CITY),
    (reports.report_stats_rounded, sql.REPORT_STATS_ROUNDED),
    (reports.stats_all_presets, sql.STATS_ALL_PRESETS),
    (reports.stats_type_overview, sql.STATS_TYPE_OVERVIEW),
    (reports.report_slots_space, sql.REPORT_SLOTS_SPACE),
    (reports.report_slots_municipality, sql.REPORT_SLOTS_MUNICIPALITY),
    (reports.report_slots_city, sql.REPORT_SLOTS_CITY),
    (reports.slots_both_privacy, sql.SLOTS_BOTH_PRIVACY),
    (reports.slot_grid, sql.SLOT_GRID),
    (reports.city_summary_label, sql.CITY_SUMMARY_LABEL),
    (reports.report_frequent_latest, sql.REPORT_FREQUENT_LATEST),
    (reports.earliest_readings, sql.EARLIEST_READINGS),
    (reports.latest_readings, sql.LATEST_READINGS),
    (reports.window_value_counts, sql.WINDOW_VALUE_COUNTS),
    (reports.window_distinct_values, sql.WINDOW_DISTINCT_VALUES),
    (reports.window_relative_frequency, sql.WINDOW_RELATIVE_FREQUENCY),
    (reports.frequent_values, sql.FREQUENT_VALUES),
    (reports.frequent_values_per_batch, sql.FREQUENT_VALUES_PER_BATCH),
    (reports.latest_frequent_window, sql.LATEST_FREQUENT_WINDOW),
    (reports.frequent_values_daily, sql.FREQUENT_VALUES_DAILY),
    (reports.sensor_dispatch_audit, sql.SENSOR_DISPATCH_AUDIT),
    (reports.sensor_outages, sql.SENSOR_OUTAGES),
    (reports.readings_repair, sql.READINGS_REPAIR),
    (upkeep.implausible_temperatures, sql.IMPLAUSIBLE_TEMPERATURES),
    (upkeep.landing_lag_profile, sql.LANDING_LAG_PROFILE),
    (upkeep.sensor_bias, sql.SENSOR_BIAS),
    (upkeep.heated_empty_spaces, sql.HEATED_EMPTY_SPACES),
    (upkeep.battery_outlook, sql.BATTERY_OUTLOOK),
    (upkeep.readings_backfill, sql.READINGS_BACKFILL),
    (streams.backend_ingest_stream, sql.BACKEND_INGEST_STREAM),
    (streams.backend_slot_stream, sql.BACKEND_SLOT_STREAM),
    (streams.backend_frequent_stream, sql.BACKEND_FREQUENT_STREAM),
    (streams.backend_frequent_stream_per_batch, sql.BACKEND_FREQUENT_STREAM_PER_BATCH),
    (streams.standalone_stats_stream, sql.STANDALONE_STATS_STREAM),
    (streams.standalone_slot_stream, sql.STANDALONE_SLOT_STREAM),
    (streams.standalone_frequent_stream, sql.STANDALONE_FREQUENT_STREAM),
    (streams.stream_daily_stats_municipality, sql.STREAM_DAILY_STATS_MUNICIPALITY),
    (streams.stream_slot_means, sql.STREAM_SLOT_MEANS),
    (streams.stream_parse_topic_records, sql.STREAM_PARSE_TOPIC_RECORDS),
    (streams.faulty_topic_landing, sql.FAULTY_TOPIC_LANDING),
    (streams.live_sensor_status, sql.LIVE_SENSOR_STATUS),
    (streams.landing_file_ledger, sql.LANDING_FILE_LEDGER),
]

# Streams are slower, and the per-window value listings run to a million rows
# on the odd tables; the odd tables exercise the other batch jobs.
ODD_JOBS = [j for j in JOBS if j[0].__module__ != streams.__name__
            and j[0] not in (reports.window_value_counts, reports.window_relative_frequency)]


@pytest.fixture(scope="module")
def duck_small():
    return duck_connection(f"{DATA_DIR}/sf0.001")


@pytest.fixture(scope="module")
def duck_odd():
    return duck_connection(f"{DATA_DIR}/odd")


@pytest.mark.parametrize("job,statement", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_tables(spark, duck_small, job, statement):
    assert_same_rows(job(spark, f"{DATA_DIR}/sf0.001"), duck_small, statement)


@pytest.mark.parametrize("job,statement", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_odd_tables(spark, duck_odd, job, statement):
    assert_same_rows(job(spark, f"{DATA_DIR}/odd"), duck_odd, statement)


def test_larger_windows_find_heavy_hitters(spark, duck_small):
    """With 24 h windows sliding by 6 h the small tables do hold frequent values."""
    statement = (sql.FREQUENT_VALUES.replace(str(sql.PANE_US), str(6 * 3600 * 1_000_000))
                 .replace(f"range(0, {sql.WINDOW_PANES})", "range(0, 4)")
                 .replace(str(sql.WINDOW_US), str(24 * 3600 * 1_000_000))
                 .replace("> 5 * wt.total", "> 2 * wt.total"))
    out = reports.frequent_values(spark, f"{DATA_DIR}/sf0.001", "24 hours", "6 hours", k=2)
    assert assert_same_rows(out, duck_small, statement) > 0
