"""Stored readings: validity, the trailing-period clock, head and tail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moteflow.functions.numbers import is_finite
from moteflow.functions.timeparts import MICROS_PER_DAY, MICROS_PER_SECOND, seconds

STORED_KEY_PATTERN = r"^\d+-[0-3]\z"


def _sensor_number() -> Column:
    """The number before the dash of a valid ``sensor_key``: ``<digits>-<0-3>`` once trimmed, ending in ``sensor_type``."""
    key = F.trim(F.col("sensor_key"))
    valid = key.rlike(STORED_KEY_PATTERN) & (F.substring_index(key, "-", -1).cast("int") == F.col("sensor_type"))
    return F.when(valid, F.substring_index(key, "-", 1).try_cast("bigint"))


def valid_stored(stored: DataFrame) -> DataFrame:
    """Valid stored readings with the sensor number split from the key.

    A row is valid when its trimmed key is ``<digits>-<0-3>`` with the suffix
    equal to ``sensor_type`` and its measurement is a finite number.  The
    32-bit stored values are widened exactly to doubles.  Repeated documents
    are kept: each counts.
    """
    measurement = F.col("measurement").cast("double")
    return stored.where(_sensor_number().isNotNull() & is_finite(measurement)).select(
        "doc_id",
        "read_time",
        _sensor_number().alias("sensor_id"),
        "sensor_type",
        measurement.alias("measurement"),
    )


def stored_voltages(stored: DataFrame) -> DataFrame:
    """Finite voltages of stored readings with a valid key, whatever they measured."""
    voltage = F.col("voltage").cast("double")
    return stored.where(_sensor_number().isNotNull() & is_finite(voltage)).select(
        _sensor_number().alias("sensor_id"), "read_time", voltage.alias("voltage"))


def not_stored(fed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed readings that the store lacks, each once, under the smallest ``line_no`` that holds it.

    Both sides are compared by sensor, type, time and the 32-bit values that the store keeps.
    """
    same = ["read_time", "sensor_id", "sensor_type", "measurement", "voltage"]
    # Adding 0 turns -0 into 0, so both are one value.
    values = {c: F.col(c).cast("float") + F.lit(0).cast("float") for c in ("measurement", "voltage")}
    new = fed.withColumns(values).groupBy(*same).agg(F.min("line_no").alias("line_no"))
    known = stored.select("read_time", _sensor_number().alias("sensor_id"), "sensor_type", *[v.alias(c) for c, v in values.items()])
    return new.join(known, same, "left_anti").select("line_no", *same)


def latest_time(df: DataFrame, column: str = "read_time") -> Column:
    """The newest time in ``df``, as a literal.

    The one-row aggregate runs first (it reads a single column, aggregating
    partially on every partition) and only its value reaches the driver.  As
    a literal, the trailing-period bound built from it is pushed into the
    Parquet scan, so row groups (and date partitions) older than the period
    are skipped.  An empty table gives a null bound, which selects nothing.
    """
    micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def period_start(now: Column, days: int) -> Column:
    """``now`` minus a whole number of 24-hour days, as a timestamp."""
    return F.timestamp_micros(F.unix_micros(now) - F.lit(days * MICROS_PER_DAY))


def in_trailing_period(now: Column, days: int, column: str = "read_time") -> Column:
    """Rows strictly newer than ``now - days``."""
    return F.col(column) > period_start(now, days)


def _ranked(rows: DataFrame, n: int) -> DataFrame:
    w = Window.orderBy("read_time", "doc_id")
    return rows.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "doc_id", "read_time", "sensor_key", "measurement",
    )


def outages(valid: DataFrame, now: Column, gap="24 hours") -> DataFrame:
    """Silences of each sensor that are longer than ``gap``: ``sensor_id, silent_from, silent_to``.

    ``silent_to`` is null if no later reading follows; such a silence counts
    once ``now`` is further away than ``gap``.  Time is cut into blocks as long
    as ``gap``.  No silence fits between two readings of one block, so each
    block is reduced to its first and last reading where the rows lie, and only
    these summaries are put in order: a busy sensor costs no more than a quiet one.
    """
    gap_us = seconds(gap) * MICROS_PER_SECOND
    at = F.unix_micros("read_time")
    runs = valid.groupBy("sensor_id", (at - F.pmod(at, F.lit(gap_us))).alias("block")).agg(
        F.min("read_time").alias("first"), F.max("read_time").alias("silent_from"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("block"))
    until = F.coalesce(F.unix_micros("silent_to"), F.unix_micros(now))
    return (runs.withColumn("silent_to", following).where(until > F.unix_micros("silent_from") + F.lit(gap_us))
            .select("sensor_id", "silent_from", "silent_to"))


STORED_COLUMNS = ("sensor_type", "read_time", "sensor_key", "measurement", "voltage")


def without_copies(stored: DataFrame) -> DataFrame:
    """One document of each set that differs only in ``doc_id``: the one with the smallest, and ``n_copies``."""
    kept = F.min(F.struct("doc_id", *[F.col(c).alias(c) for c in STORED_COLUMNS])).alias("kept")
    return stored.groupBy(*STORED_COLUMNS).agg(kept, F.count(F.lit(1)).alias("n_copies")).select("kept.*", "n_copies")


def earliest(stored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stored rows by read time, then document id.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its own first ``n`` and only those reach the final merge, so the ranking
    window runs over at most ``n`` rows.
    """
    head = (stored.select("doc_id", "read_time", "sensor_key",
                          F.col("measurement").cast("double").alias("measurement"))
            .orderBy("read_time", "doc_id").limit(n))
    return _ranked(head, n)


def latest(stored: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` stored rows by read time, then document id, in forward order."""
    tail = (stored.select("doc_id", "read_time", "sensor_key",
                          F.col("measurement").cast("double").alias("measurement"))
            .orderBy(F.col("read_time").desc(), F.col("doc_id").desc()).limit(n))
    return _ranked(tail, n)
