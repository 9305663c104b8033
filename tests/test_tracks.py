"""Ship track operators against whole-ship DuckDB windows, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_frames_match, duck
from seastate.operators import tracks as ops
from seastate.plans import tracks as jobs

CASES = [
    ("great_circle_distance", jobs.great_circle_distance, ops.GREAT_CIRCLE_DISTANCE_SQL),
    ("track_speed", jobs.track_speed, ops.TRACK_SPEED_SQL),
    ("backfill_datetime", jobs.backfill_datetime, ops.BACKFILL_DATETIME_SQL),
    ("speed_resume_point", jobs.speed_resume_point, ops.SPEED_RESUME_POINT_SQL),
    ("track_slice", jobs.track_slice, ops.TRACK_SLICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql), rel=1e-9, abs_=1e-6)


SCHEMA = "id long, ship int, datetime timestamp, latitude double, longitude double"


def test_speed_rules(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [
        (1, 5, t0, 0.0, 0.0),
        (2, 5, t0 + dt.timedelta(seconds=100), 0.0, 0.01),       # 1111.95 m in 100 s
        (3, 5, t0 + dt.timedelta(seconds=100), 0.0, 0.01),       # same place, zero seconds: 0
        (4, 5, t0 + dt.timedelta(seconds=100), 0.0, 0.02),       # moved in zero seconds: NULL
        (5, 5, t0 + dt.timedelta(seconds=200), None, 0.02),      # no position: NULL
        (6, 5, t0 + dt.timedelta(seconds=300), 0.0, 0.03),       # previous has no position: NULL
        (7, 5, None, 0.0, 0.03),                                  # no time: NULL
        (8, 6, t0, 0.0, 0.0),                                     # first fix of another ship
    ]
    got = {r.id: r.speed for r in ops.track_speed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: None, 2: 11.12, 3: 0.0, 4: None, 5: None, 6: None, 7: None, 8: None}


def test_buckets_do_not_change_the_result(spark, small):
    tracks = spark.read.parquet(f"{small}/ship_tracks.parquet")
    a = {r.id: r.speed for r in ops.track_speed(tracks).collect()}
    b = {r.id: r.speed for r in ops.track_speed(tracks, bucket_seconds=600, id_bucket=7).collect()}
    assert a == b


def test_one_degree_on_the_equator(spark):
    rows = [(1, 5, dt.datetime(2023, 1, 1), 0.0, 0.0), (2, 5, dt.datetime(2023, 1, 2), 0.0, 1.0)]
    got = {r.id: r.distance_m for r in ops.great_circle_distance(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] is None and got[2] == pytest.approx(111195.08, abs=0.01)


def test_slice_buckets_do_not_change_the_result(spark, small):
    tracks = spark.read.parquet(f"{small}/ship_tracks.parquet")
    a = sorted(tuple(r) for r in ops.track_slice(tracks, n=50).collect())
    b = sorted(tuple(r) for r in ops.track_slice(tracks, n=50, bucket_seconds=600).collect())
    c = sorted(tuple(r) for r in ops.track_slice(tracks, n=50, bucket_seconds=10 ** 9).collect())
    assert a == b == c and len(a) > 0
    assert all(r[2] <= 50 for r in a)
