"""Key changes and deletions through every link, renumbering, and commits that readers see whole."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck
from seastate.operators import key_changes as ops
from seastate.plans import key_changes as jobs
from seastate.plans.table_store import TableStore
from seastate.sources.tables import Tables

#: One parent with two rows and the children of both, for every link.
FAMILY = {
    "ships": [(1,), (2,)], "callsigns": [(1,), (2,), (None,), (9,)],
    "float_files": [(1,), (2,)], "float_profiles": [(11, 1), (12, 2), (13, None), (14, 9)],
    "float_levels": [(21, 11), (22, 12), (23, 14)], "levels_recent": [(21, 11), (22, 12)], "level_flags": [(21,), (22,), (23,)],
    "cast_files": [(1,), (2,)], "cruises": [(5,), (6,)], "cast_stations": [(31, 1, 5), (32, 2, 6), (33, None, 5)],
    "cast_samples": [(41, 31), (42, 32), (43, 33)], "cast_sample_flags": [(41,), (41,), (42,)],
}
COLUMNS = {"ships": "imono long", "callsigns": "ship_id long", "float_profiles": "id long, file_id long",
           "float_levels": "id long, profile_id long", "levels_recent": "id long, profile_id long",
           "cast_stations": "id long, file_id long, cruise_id long", "cast_samples": "id long, station_id long"}


@pytest.fixture(scope="module")
def family(spark):
    return {name: spark.createDataFrame(rows, COLUMNS.get(name, "id long")) for name, rows in FAMILY.items()}


def changed(spark, family, table, old, new):
    found = ops.change_keys(family, {table: spark.createDataFrame([(old, new)], "old_id long, new_id long")})
    key = lambda row: tuple((v is None, v) for v in row)
    return {name: sorted(map(tuple, frame.collect()), key=key) for name, frame in found.items()}


@pytest.mark.parametrize("table,old,want", [
    ("ships", 1, {"ships": [(2,), (77,)], "callsigns": [(2,), (9,), (77,), (None,)]}),
    ("float_files", 1, {"float_files": [(2,), (77,)], "float_profiles": [(11, 77), (12, 2), (13, None), (14, 9)]}),
    ("float_profiles", 11, {"float_levels": [(21, 77), (22, 12), (23, 14)], "levels_recent": [(21, 77), (22, 12)]}),
    ("float_levels", 21, {"levels_recent": [(22, 12), (77, 11)], "level_flags": [(22,), (23,), (77,)]}),
    ("cast_files", 2, {"cast_stations": [(31, 1, 5), (32, 77, 6), (33, None, 5)]}),
    ("cruises", 5, {"cast_stations": [(31, 1, 77), (32, 2, 6), (33, None, 77)]}),
    ("cast_stations", 31, {"cast_samples": [(41, 77), (42, 32), (43, 33)]}),
    ("cast_samples", 41, {"cast_sample_flags": [(42,), (77,), (77,)]}),
])
def test_a_new_key_reaches_every_child(spark, family, table, old, want):
    got = changed(spark, family, table, old, 77)
    assert {name: got[name] for name in want} == want


def test_deletions_go_all_the_way_down(spark, family):
    got = changed(spark, family, "float_files", 1, None)
    assert got["float_profiles"] == [(12, 2), (14, 9), (13, None)] or got["float_profiles"] == [(12, 2), (13, None), (14, 9)]
    assert got["float_levels"] == [(22, 12), (23, 14)] and got["levels_recent"] == [(22, 12)] and got["level_flags"] == [(22,), (23,)]
    got = changed(spark, family, "cruises", 5, None)
    assert got["cast_stations"] == [(32, 2, 6)] and got["cast_samples"] == [(42, 32)] and got["cast_sample_flags"] == [(42,)]


def test_keys_can_be_swapped_but_not_shared(spark, small, tmp_path):
    ids = [r.id for r in Tables(spark, small).cruises.select("id").orderBy("id").limit(2).collect()]
    swap = spark.createDataFrame([(ids[0], ids[1]), (ids[1], ids[0])], "old_id long, new_id long")
    store = jobs.apply_key_changes(spark, small, {"cruises": swap}, str(tmp_path))
    before = {r.id: r.cruise_id for r in Tables(spark, small).cast_stations.collect()}
    after = {r.id: r.cruise_id for r in store.read("cast_stations").collect()}
    other = {ids[0]: ids[1], ids[1]: ids[0]}
    assert after == {i: other.get(c, c) for i, c in before.items()} and after != before
    assert store.read("float_levels") is None
    with pytest.raises(ValueError):
        jobs.apply_key_changes(spark, small, {"cruises": spark.createDataFrame([(ids[0], ids[1])], swap.schema)})


@pytest.mark.parametrize("which", ["small", "odd"])
def test_renumbering_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_frames_match(jobs.renumber_keys(spark, folder), duck(folder, jobs.RENUMBER_KEYS_SQL))


def test_numbers_have_no_gaps_in_many_ranges(spark):
    values = spark.range(0, 7000, 7).repartition(40)
    assert {(r.old_id, r.place) for r in ops.numbered(values).collect()} == {(7 * i, i + 1) for i in range(1000)}
    assert {(r.old_id, r.place) for r in ops.numbered(values, True).collect()} == {(7 * i, 1000 - i) for i in range(1000)}


def test_store_shows_whole_commits_only(spark, tmp_path):
    store, rows = TableStore(spark, str(tmp_path)), lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    ids = lambda name: sorted(r.id for r in store.read(name).collect())
    assert store.read("a") is None
    store.commit(whole={"a": rows(1), "b": rows(1)})
    rows(99).write.parquet(f"{tmp_path}/a/stopped")  # what a stopped run leaves
    store.commit(added={"a": rows(2)}, label="batch 1")
    store.commit(added={"a": rows(2)}, label="batch 1")
    assert ids("a") == [1, 2] and ids("b") == [1]
    store.commit(whole={"a": rows(3)}, added={"b": rows(4)})
    assert ids("a") == [3] and ids("b") == [1, 4]


def test_constraint_check_by_hand_and_reads_tables_once(spark, small):
    from types import SimpleNamespace

    from seastate.operators.maintenance import check_constraints

    rows = {
        "float_files": ("id long", [(1,), (1,), (2,)]), "float_profiles": ("id long, file_id long", [(5, 1), (6, 9), (7, 9), (8, None)]),
        "float_levels": ("id long, profile_id long", [(1, 5), (None, 99)]), "ships": ("imono int", [(1,)]),
        "callsigns": ("ship_id int", [(1,), (2,), (None,)]), "cruises": ("id long", [(1,)]),
        "cast_stations": ("id long, cruise_id long", [(1, 1)]), "cast_samples": ("id long, station_id long", [(1, 1), (2, None)]),
        "cast_sample_flags": ("id long, measure string", [(1, "T"), (1, "T"), (None, "S"), (2, None), (2, None)])}
    made = SimpleNamespace(**{name: spark.createDataFrame(r, kind) for name, (kind, r) in rows.items()})
    assert sorted(map(tuple, check_constraints(made).collect())) == sorted([
        ("float_files", "primary_key", "id", "1", 2), ("float_profiles", "foreign_key", "file_id", "9", 2),
        ("float_levels", "primary_key", "id", "", 1), ("float_levels", "foreign_key", "profile_id", "99", 1),
        ("callsigns", "foreign_key", "ship_id", "2", 1), ("cast_samples", "not_null", "station_id", "", 1),
        ("cast_sample_flags", "not_null", "id", "", 1), ("cast_sample_flags", "unique", "id,measure", "1/T", 2)])
    plan = check_constraints(Tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("Initial Plan")[-1]
    assert plan.count("FileScan") == 10
