"""Float selections against DuckDB statements of the same rules, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match, duck
from seastate.functions.geo import TROPICAL_ATLANTIC
from seastate.operators import floats as ops
from seastate.plans import floats as jobs

CASES = [
    ("good_profiles", jobs.good_profiles, ops.GOOD_PROFILES_SQL),
    ("good_temperature_levels", jobs.good_temperature_levels, ops.GOOD_TEMPERATURE_LEVELS_SQL),
    ("surface_levels", jobs.surface_levels, ops.SURFACE_LEVELS_SQL),
    ("isotherm_candidates", jobs.isotherm_candidates, ops.ISOTHERM_CANDIDATES_SQL),
    ("isotherm_depth", jobs.isotherm_depth, ops.ISOTHERM_DEPTH_SQL),
    ("recent_profiles", jobs.recent_profiles, ops.RECENT_PROFILES_SQL),
    ("first_level", jobs.first_level, ops.FIRST_LEVEL_SQL),
    ("profiles_in_region", jobs.profiles_in_region, ops.PROFILES_IN_REGION_SQL),
    ("levels_in_region", jobs.levels_in_region, ops.LEVELS_IN_REGION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql), rel=1e-6)


def test_isotherm_candidates_minimum_slice(spark, small, medium):
    assert jobs.isotherm_candidates(spark, small).count() > 0
    assert jobs.isotherm_candidates(spark, medium).count() > jobs.isotherm_candidates(spark, small).count()


def test_region_examples(spark):
    pts = [(-25.0, 30.0, True), (-25.0, -30.0, True), (20.0, 0.0, True), (20.0, 23.0, True),
           (-25.0, 31.5, False), (21.0, 0.0, False), (19.0, 25.0, False), (155.0, 0.0, False),
           (None, 0.0, False), (0.0, 95.0, False), (-200.0, 0.0, False)]
    df = spark.createDataFrame(pts, "lon double, lat double, want boolean")
    got = df.select("want", TROPICAL_ATLANTIC.covers("lon", "lat").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_point_round_trip(spark):
    vals = [(1, -25.123456789012345, 0.1), (2, 1e-5, -89.99999999), (3, None, 1.0), (4, 99999.0, 0.0),
            (5, -180.0, 90.0)]
    df = spark.createDataFrame(vals, "id long, longitude double, latitude double")
    rows = {r.id: r for r in ops.point_columns(df).collect()}
    for i, lon, lat in vals:
        if lon is None or lat is None:
            assert rows[i].wkt is None and rows[i].x is None
        else:
            assert rows[i].x == lon and rows[i].y == lat
            assert rows[i].wkt.startswith("POINT(") and "E" not in rows[i].wkt


def test_isotherm_depth_hand_case(spark):
    levels = spark.createDataFrame(
        [(i, 1, i, float(p), 1, float(t)) for i, (p, t) in enumerate(
            [(5, 28), (10, 27), (20, 26), (30, 25), (40, 24), (50, 22), (60, 21), (70, 20.0),
             (80, 18), (90, 16), (100, 14), (110, 12)])] + [(99, 1, 12, float("nan"), 1, 30.0)],
        "id long, profile_id long, level_no int, pressure float, pressure_qc smallint, temperature float")
    levels = levels.withColumn("temperature_qc", F.lit(1).cast("smallint"))
    profiles = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2023, 1, 1), 0.0, 0.0, 1, 1)],
        "id long, platform int, cycle int, datetime timestamp, latitude double, longitude double, "
        "datetime_qc smallint, position_qc smallint")
    row = ops.isotherm_depth(profiles, levels).collect()[0]
    # 20.0 at 70 dbar then 18 at 80 dbar: the crossing pair is (70, 80), z = 70 + 0 * ... = 70.
    assert row.z20 == pytest.approx(70.0)


def test_isotherm_depth_bands_do_not_change_the_result(spark, medium):
    from seastate.sources.tables import Tables

    t = Tables(spark, medium)
    a = sorted(tuple(r) for r in ops.isotherm_depth(t.float_profiles, t.float_levels).collect())
    b = sorted(tuple(r) for r in ops.isotherm_depth(t.float_profiles, t.float_levels, band=3.0).collect())
    c = sorted(tuple(r) for r in ops.isotherm_depth(t.float_profiles, t.float_levels, band=1e6).collect())
    assert a == b == c and len(a) > 0
