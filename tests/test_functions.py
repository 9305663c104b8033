"""Column helpers on hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seastate.operators.tracks import speed_between
from seastate.functions import geo, timecols
from seastate.functions.quality import nan_to_null, qc_in, qc_passes


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0].v


@pytest.mark.parametrize("as_of,want", [
    ("2024-03-31", dt.datetime(2024, 2, 29)), ("2024-02-01", dt.datetime(2024, 1, 1)),
    ("2023-03-31", dt.datetime(2023, 2, 28)), ("2024-01-15 06:30:00", dt.datetime(2023, 12, 15, 6, 30)),
])
def test_month_before_clamps_the_day(spark, as_of, want):
    assert _one(spark, timecols.month_before(as_of)) == want


# Made-up date strings, some deliberately malformed, for the test.
@pytest.mark.parametrize("text,want", [
    ("20240229235959", dt.datetime(2024, 2, 29, 23, 59, 59)), ("20230229000000", None),
    ("2024010100000", None), ("202401010000000", None), (" 20240101000000", None), ("2024010100000x", None),
])
def test_compact_timestamps_are_strict(spark, text, want):
    assert _one(spark, timecols.parse_compact(F.lit(text))) == want


@pytest.mark.parametrize("secs,hours", [(-5400, -1), (5400, 2), (1799, 0), (1800, 1), (-1800, 0), (-1801, -1)])
def test_whole_hours_round_halves_up(spark, secs, hours):
    assert _one(spark, timecols.whole_hours_half_up(F.lit(secs))) == hours


@pytest.mark.parametrize("metres,want", [(5.015, 5.02), (2.675, 2.68), (5.0149, 5.02), (5.0144, 5.01), (0.0, 0.0)])
def test_speeds_round_halves_away_from_zero(spark, metres, want):
    assert _one(spark, speed_between(F.lit(metres), F.lit(1.0))) == want


def test_day_counts_up_to_the_range_of_timestamps(spark):
    start = F.lit("1950-01-01 00:00:00").cast("timestamp")
    later = lambda days: _one(spark, F.unix_seconds(timecols.plus_days(start, F.lit(days))))
    assert later(1.05e8) == 105_000_000 * 86400 - 631152000
    assert later(1.1e8) is None and later(float("nan")) is None and later(999999.0) is None


def test_as_of_with_a_time_zone(spark):
    assert _one(spark, F.unix_seconds(timecols.as_timestamp("2024-02-01T02:00:00+02:00"))) == 1706745600


def test_haversine_symmetry_and_nulls(spark):
    a = _one(spark, geo.haversine_m(F.lit(10.0), F.lit(20.0), F.lit(-5.0), F.lit(33.0)))
    b = _one(spark, geo.haversine_m(F.lit(-5.0), F.lit(33.0), F.lit(10.0), F.lit(20.0)))
    assert a == pytest.approx(b) and a > 0
    assert _one(spark, geo.haversine_m(F.lit(1.0), F.lit(1.0), F.lit(1.0), F.lit(1.0))) == 0.0
    assert _one(spark, geo.haversine_m(F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0), F.lit(1.0))) is None
    antipode = _one(spark, geo.haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)))
    assert antipode == pytest.approx(geo.EARTH_RADIUS_M * 3.141592653589793)


def test_degrees_window():
    assert geo.degrees_window() == pytest.approx(0.8979885, abs=1e-7)


def test_polygon_must_be_convex():
    with pytest.raises(ValueError):
        geo.SphericalPolygon([(0, 0), (10, 0), (5, 2), (10, 10), (0, 10)])


def test_quality_predicates_and_nan(spark):
    assert _one(spark, qc_in(F.lit(None).cast("smallint"))) is None
    assert _one(spark, qc_passes(F.lit(None).cast("smallint"))) is False
    assert _one(spark, qc_in(F.lit(2))) is True and _one(spark, qc_in(F.lit(3))) is False
    assert _one(spark, nan_to_null(F.lit(float("nan")))) is None


def test_plain_decimal_reads_back_exactly(spark):
    import random

    rnd = random.Random(7)
    values = [0.0, -0.0, 1.0, -25.5, 3.5505, 1e-30, -1.5e300, 99999.0, 1e7, 123456789.125, 0.1 + 0.2,
              5e-324, 1.7976931348623157e308, 1e22, 1e21, 0.001, 0.0001]
    values += [rnd.uniform(-180, 180) for _ in range(200)] + [10 ** rnd.uniform(-40, 40) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", geo.plain_decimal("x").alias("t")).collect()
    for r in rows:
        assert "E" not in r.t and "e" not in r.t, r.t
        assert float(r.t) == r.x, (r.x, r.t)
    special = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double")
    texts = [r.t for r in special.select(geo.plain_decimal("x").alias("t")).collect()]
    assert texts[0] == "NaN" and texts[1] == "Infinity" and texts[2] is None


def test_absurd_day_counts_give_null_not_an_error(spark):
    # Made-up out-of-range day counts for the test.
    df = spark.createDataFrame([(1e300,), (-1e20,), (float("inf"),), (27028.75,)], "j double")
    got = [r.t for r in df.select(timecols.plus_days(timecols.as_timestamp("1950-01-01"), "j").alias("t")).collect()]
    assert got[:3] == [None, None, None] and got[3] == dt.datetime(2024, 1, 1, 18)
