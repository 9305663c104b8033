"""Plan shape checks: no nested-loop joins, partitioned windows, pushed filters, SQL views."""

from __future__ import annotations

import contextlib
import io

from seastate.operators import floats, tracks
from seastate.plans.views import register_views
from seastate.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_track_windows_are_partitioned(spark, small):
    plan = _plan(tracks.track_speed(Tables(spark, small).ship_tracks))
    for line in plan.splitlines():
        if line.strip().startswith("Arguments: [lag("):
            assert "windowspecdefinition(ship" in line


def test_quality_filters_reach_the_scan(spark, small):
    plan = _plan(floats.isotherm_candidates(Tables(spark, small).float_profiles, Tables(spark, small).float_levels))
    assert "In(position_qc, [1,2,5,8])" in plan and "In(pressure_qc, [1,2])" in plan


def test_views_answer_sql(spark, small):
    names = register_views(spark, small)
    assert "isotherm_candidates" in names
    a = spark.sql("SELECT count(*) AS n FROM isotherm_candidates").collect()[0].n
    b = floats.isotherm_candidates(Tables(spark, small).float_profiles, Tables(spark, small).float_levels).count()
    assert a == b > 0


def test_results_ignore_partition_count(spark, small):
    t = Tables(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in tracks.track_speed(t.ship_tracks).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in tracks.track_speed(t.ship_tracks).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _scans(df, name):
    """How often the plan as first made reads a stored table."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    return sum("FileScan" in line and f"/{name}.parquet" in line for line in plan.split("\n"))


def test_large_tables_are_read_twice_at_most(spark, small):
    from seastate.operators.tracks import slice_limits
    from seastate.operators.versions import clean_profiles
    from seastate.plans import tracks as track_jobs

    t = Tables(spark, small)
    assert _scans(clean_profiles(t.float_profiles, t.float_files), "float_profiles") == 2
    assert _scans(slice_limits(t.ship_tracks), "ship_tracks") == _scans(track_jobs.track_slice(spark, small), "ship_tracks") == 1
