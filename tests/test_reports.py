"""Trailing-period statistics and slot labels on hand-made tables."""

import pytest

from moteflow.plans import reports
from tables import LOCATIONS, REGISTRY, STORED, stored_rows, write

# Made-up readings: sensors 1 and 10 sit in space 1 (1000, public), sensor 23
# in space 2 (1050, private); sensor 99 is in no location file.
READINGS = [
    ("2020-03-01 00:00:00", "1-0", 18.25),
    ("2020-03-01 00:15:00", "1-0", 19.45),
    ("2020-03-01 00:15:00.001", "10-0", 19.5),
    ("2020-03-01 00:20:00", "23-0", 21.0),
    ("2020-03-01 00:21:00.5", "10-1", 40.25),
    ("2020-03-01 00:23:00.5", "99-0", 25.0),
    ("2020-03-01 00:24:00", " 10-0", float("nan")),
    ("2020-03-01 00:25:00", "10-", 30.0),
]
LOCATION_LINES = [
    ("locations/space_0000000001.txt", "1 10.5 3"),
    ("locations/space_0000000001.txt", "10 11 4\r"),
    ("locations/space_0000000002.txt", "23 1 1"),
    ("locations/space_0000000002.txt", "# header"),
    ("locations/space_0000000003.txt", "23 5 5"),
]
SPACES = [(1, 1000, "public"), (2, 1050, " Private "), (3, 1060, "publik")]


@pytest.fixture()
def folder(spark, tmp_path):
    d = str(tmp_path)
    write(spark, d, "stored_readings", stored_rows(READINGS), STORED)
    write(spark, d, "mote_locations", LOCATION_LINES, LOCATIONS)
    write(spark, d, "space_registry", SPACES, REGISTRY)
    return d


def rows(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_stats_per_level(spark, folder):
    space = rows(reports.report_stats_space(spark, folder, 0, 1), ["space_id"])
    assert set(space) == {1, 2}
    assert space[1].n == 3 and space[1].min_value == 18.25 and space[1].max_value == 19.5
    assert space[1].mean_value == pytest.approx((18.25 + 19.45 + 19.5) / 3, rel=1e-6)
    muni = rows(reports.report_stats_municipality(spark, folder, 0, 1), ["municipality"])
    assert set(muni) == {1000, 1050} and muni[1050].n == 1 and muni[1050].mean_value == 21.0
    city = reports.report_stats_city(spark, folder, 0, 1).collect()
    assert len(city) == 1 and city[0].n == 5 and city[0].max_value == 25.0
    assert city[0].mean_value == pytest.approx(20.64, rel=1e-6)


def test_no_selected_rows_give_no_rows(spark, folder):
    assert reports.report_stats_city(spark, folder, 2, 7).count() == 0
    assert reports.report_stats_municipality(spark, folder, 3, 7).count() == 0


def test_later_reading_of_other_type_moves_now(spark, tmp_path):
    d = str(tmp_path)
    more = READINGS + [("2020-03-02 00:15:00", "10-1", 41.0)]
    write(spark, d, "stored_readings", stored_rows(more), STORED)
    write(spark, d, "mote_locations", LOCATION_LINES, LOCATIONS)
    write(spark, d, "space_registry", SPACES, REGISTRY)
    space = rows(reports.report_stats_space(spark, d, 0, 1), ["space_id"])
    assert space[1].n == 1 and space[1].min_value == 19.5
    # The slot report's clock is the newest temperature reading, which did not move.
    slots = rows(reports.report_slots_space(spark, d, "public", 30), ["space_id", "slot"])
    assert set(slots) == {(1, 0), (1, 1), (1, 95)}


def test_slot_labels_per_level(spark, folder):
    for level_rows in (reports.report_slots_space(spark, folder), reports.report_slots_municipality(spark, folder)):
        got = {r.slot: r.label for r in level_rows.collect()}
        assert got == {0: "nighttime", 1: "daytime", 95: "nighttime"}
    city = rows(reports.report_slots_city(spark, folder), ["slot"])
    assert city[1].mean_value == 19.5 and city[1].n == 1
    private = rows(reports.report_slots_municipality(spark, folder, "private"), ["municipality", "slot"])
    assert set(private) == {(1050, 1)}
    label = reports.city_summary_label(spark, folder).collect()
    assert [(r.slot, r.label) for r in label] == [(95, "nighttime")]


def test_grid_is_dense_with_null_cells(spark, folder):
    grid = reports.slot_grid(spark, folder, "private").collect()
    assert {(r.municipality, r.slot): r.label for r in grid} == {
        (1050, 0): None, (1050, 1): "daytime", (1050, 95): None}


def test_placement_faults(spark, folder):
    dup = reports.duplicate_placements(spark, folder).collect()
    assert [(r.sensor_id, r.n_lines, r.n_spaces, r.chosen_space) for r in dup] == [(23, 2, 2, 2)]
    unreg = {r.space_id: (r.n_sensors, r.problem) for r in reports.unregistered_spaces(spark, folder).collect()}
    assert unreg == {3: (0, "privacy")}
    unplaced = reports.unplaced_sensor_readings(spark, folder).collect()
    assert [(r.sensor_id, r.n) for r in unplaced] == [(99, 1)]
    listing = rows(reports.space_dimension_load(spark, folder), ["sensor_id"])
    assert listing[23].space_id == 2 and listing[23].privacy == "private" and listing[10].x == 11.0


def test_all_presets_grow_with_the_period(spark, folder):
    out = reports.stats_all_presets(spark, folder).collect()
    by_type = {}
    for r in out:
        by_type.setdefault(r.sensor_type, []).append((r.period_days, r.n))
    for values in by_type.values():
        counts = [n for _, n in sorted(values)]
        assert counts == sorted(counts)
    assert {r.sensor_type for r in out} == {0, 1}
