"""Exact one-decimal rounding, slots of day and the hash assignment."""

import datetime as dt
import hashlib
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moteflow.functions.domain import MUNICIPALITY_CODES
from moteflow.functions.numbers import round_tenth
from moteflow.functions.timeparts import slot_of_day
from moteflow.operators.places import assign_by_hash

TIES = [17.95, 18.25, 18.35, 0.05, 0.15, 0.25, 2.675, -17.95, -0.05, 1e15, 123456.65, 19.45, 0.0]


def _spark_round(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return [r[0] for r in df.select(round_tenth(F.col("x"))).collect()]


def test_rounding_matches_python_on_ties(spark):
    assert _spark_round(spark, TIES) == [round(v, 1) for v in TIES]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=400))
def test_rounding_matches_python(spark, values):
    assert _spark_round(spark, values) == [round(v, 1) for v in values]


def test_rounding_of_float32_values_matches_python(spark):
    # Every 32-bit float from 15.0 to 25.0 in steps of a few ulps, widened to double.
    start = struct.unpack("<I", struct.pack("<f", 15.0))[0]
    stop = struct.unpack("<I", struct.pack("<f", 25.0))[0]
    values = [struct.unpack("<f", struct.pack("<I", i))[0] for i in range(start, stop, 97)]
    assert _spark_round(spark, values) == [round(v, 1) for v in values]


def test_slots_are_closed_on_the_right(spark):
    times = [(0, 0, 0, 0, 95), (0, 15, 0, 0, 0), (0, 15, 0, 1000, 1), (23, 59, 59, 999000, 95),
             (12, 0, 0, 0, 47), (12, 0, 0, 1, 48)]
    rows = [(dt.datetime(2020, 3, 1, h, m, s, us, tzinfo=dt.timezone.utc), want) for h, m, s, us, want in times]
    df = spark.createDataFrame(rows, "t timestamp, want int")
    got = df.select(slot_of_day(F.col("t")).alias("slot"), "want", slot_of_day(F.col("t"), False).alias("raw"))
    for r in got.collect():
        assert r.slot == r.want
    assert got.where("want = 95 and slot = 95").select("raw").collect()[0][0] in (-1, 95)


def test_hash_assignment_matches_md5(spark):
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 17, 1000, 2 ** 40)], "space_id long")
    got = {r.space_id: (r.municipality, r.privacy) for r in assign_by_hash(ids, seed=7).collect()}
    for sid, value in got.items():
        h = int(hashlib.md5(f"7:{sid}".encode()).hexdigest()[:8], 16)
        assert value == (MUNICIPALITY_CODES[h % 19], "private" if (h // 19) % 2 == 0 else "public")
