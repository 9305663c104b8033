"""Cast views and ship registry against DuckDB statements, plus a hand-made flag case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match, duck
from seastate.operators import casts as ops
from seastate.plans import casts as jobs

CASES = [
    ("pivot_flags", jobs.pivot_flags, ops.PIVOT_FLAGS_SQL),
    ("cruise_stations", jobs.cruise_stations, ops.CRUISE_STATIONS_SQL),
    ("cast_data_with_flags", jobs.cast_data_with_flags, ops.CAST_DATA_WITH_FLAGS_SQL),
    ("cruise_data_with_flags", jobs.cruise_data_with_flags, ops.CRUISE_DATA_WITH_FLAGS_SQL),
    ("good_cast_data", jobs.good_cast_data, ops.GOOD_CAST_DATA_SQL),
    ("ship_callsigns", jobs.ship_callsigns, ops.SHIP_CALLSIGNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql))


def test_pivot_case_and_nulls(spark):
    rows = [(1, "T", True, None, None, None, None), (1, " t", False, True, None, None, None),
            (1, "S", None, None, None, None, None), (2, "C", True, True, True, True, True),
            (3, "s", True, True, True, True, True)]
    flags = spark.createDataFrame(rows, "id long, measure string, global_range boolean, not_spike boolean, "
                                        "not_gradient boolean, not_digitroll boolean, climatology boolean")
    got = {r.id: r for r in ops.pivot_flags(flags).collect()}
    assert set(got) == {1, 3}
    assert got[1].global_range_t is False and got[1].not_spike_t is True and got[1].global_range_s is None
    assert got[3].global_range_t is None and got[3].climatology_s is True


def test_samples_of_one_station_are_spread(spark):
    from seastate.operators.joins import spread_join

    samples = spark.range(8000).select("id", F.when(F.col("id") % 100 > 0, 7).otherwise(F.col("id")).alias("station_id"))
    stations = spark.createDataFrame([(7, "hot"), (100, "x"), (5, "unused")], "station_id long, name string")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how, rows in (("inner", 7921), ("left", 8000)):
            out = spread_join(samples, stations, "station_id", "id", how)
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
            assert out.columns == ["station_id", "id", "name"]
            assert sum(sizes) == rows and max(sizes) < rows / 2
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
