"""Lines and keys that are only just faulty, and readings from before 1970."""

import pytest
from tables import stored_rows, STORED

from moteflow.operators import feed, frequent
from moteflow.operators.parse import raw_readings


@pytest.mark.parametrize("line, valid", [
    ("2023-10-02 00:00:59.999 1-0 18.5 2.7", True),
    ("2023-10-02 00:00:60.000 1-0 18.5 2.7", False),
    ("2023-10-02 00:00:01.000 1-0 18.5 2.7\n", False),
    ("2023-10-02 00:00:01.000 1-0\n 18.5 2.7", False),
    ("2023-10-02 00:00:01.000 1-0 18.5\n 2.7", False),
])
def test_faulty_by_a_hair(spark, line, valid):
    raw = spark.createDataFrame([(1, line)], "line_no long, line string")
    assert raw_readings(raw).count() == valid


def test_topic_is_the_sensor_type(spark):
    raw = spark.createDataFrame([(1, "2023-10-02 00:00:01.000 1-00 18.5 2.7")], "line_no long, line string")
    assert [r.topic for r in feed.publish_records(feed.sort_clean(raw)).collect()] == ["0"]


def test_approximate_windows_count_readings_before_1970(spark):
    times = [f"1969-12-31 23:{m:02d}:10" for m in (10, 20, 30, 40, 50)]
    readings = spark.createDataFrame(stored_rows([(t, "1-0", 18.5 + i) for i, t in enumerate(times)]), STORED)
    values = readings.select("read_time", "measurement")
    found = frequent.approx_distinct_per_window(values, "1 hour", "10 minutes")
    exact = frequent.window_distinct_values(values, "1 hour", "10 minutes")
    assert found.count() == exact.count()
    assert found.agg({"total": "sum"}).first()[0] == exact.agg({"total": "sum"}).first()[0] == 30
