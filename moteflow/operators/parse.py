"""Parse line and record inputs into readings, with a reject side output.

Each input row is parsed once into a struct; good rows go to the readings
and faulty rows, each with the first reason it fails, to the rejects.  The
two outputs partition the input: nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moteflow.functions.lines import (
    keep_faulty,
    keep_valid,
    with_raw_reading,
    with_tagged_reading,
    with_topic_reading,
)

READING_COLUMNS = ("read_time", "sensor_id", "sensor_type", "measurement", "voltage")


def _readings(parsed: DataFrame, keys: list[str]) -> DataFrame:
    return keep_valid(parsed, *keys).select(*keys, *READING_COLUMNS)


def parse_raw(raw: DataFrame) -> DataFrame:
    """Raw feed rows ``(line_no, line)`` with the parsed struct ``p``."""
    return with_raw_reading(raw.select("line_no", "line"))


def raw_readings(raw: DataFrame) -> DataFrame:
    """Valid raw lines as readings, keyed by ``line_no``."""
    return _readings(parse_raw(raw), ["line_no"])


def raw_rejects(raw: DataFrame) -> DataFrame:
    """Faulty raw lines, untouched, with the first failing check."""
    return keep_faulty(parse_raw(raw), "line_no", "line")


def parse_tagged(landed: DataFrame, allow_extra_fields: bool = False) -> DataFrame:
    """Landed rows with the parsed struct ``p`` of their tagged line."""
    return with_tagged_reading(landed, "line", allow_extra_fields)


def tagged_readings(landed: DataFrame, allow_extra_fields: bool = False,
                    keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Valid tagged lines as readings; exact repeats each give a row."""
    return _readings(parse_tagged(landed, allow_extra_fields), list(keys))


def tagged_rejects(landed: DataFrame, allow_extra_fields: bool = False,
                   keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Faulty tagged lines, untouched, with the first failing check."""
    return keep_faulty(parse_tagged(landed, allow_extra_fields), *keys, "line")


def parse_topics(records: DataFrame) -> DataFrame:
    """Feed-topic records with the parsed struct ``p`` of their value."""
    return with_topic_reading(records)


def topic_readings(records: DataFrame) -> DataFrame:
    """Valid topic records as readings, keyed by topic, partition and offset."""
    return _readings(parse_topics(records), ["topic", "partition", "offset"])


def topic_rejects(records: DataFrame) -> DataFrame:
    """Topic records that cannot become readings, with the first failing check."""
    return keep_faulty(parse_topics(records), "topic", "partition", "offset")
