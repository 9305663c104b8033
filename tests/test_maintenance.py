"""Profile cleaning and maintenance against DuckDB statements, plus laws (idempotence, cascades)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match, duck
from seastate.operators import maintenance as mops
from seastate.operators import versions as vops
from seastate.plans import maintenance as jobs
from seastate.plans.key_changes import cascade_changes
from seastate.sources.tables import Tables

CASES = [
    ("duplicate_profile_keys", jobs.duplicate_profile_keys, vops.DUPLICATE_PROFILE_KEYS_SQL),
    ("superseded_keys", jobs.superseded_keys, vops.SUPERSEDED_KEYS_SQL),
    ("drop_superseded_realtime", jobs.drop_superseded_realtime, vops.DROP_SUPERSEDED_REALTIME_SQL),
    ("keep_latest_version", jobs.keep_latest_version, vops.KEEP_LATEST_VERSION_SQL),
    ("clean_profiles", jobs.clean_profiles, vops.CLEAN_PROFILES_SQL),
    ("refresh_recent_levels", jobs.refresh_recent_levels, mops.REFRESH_RECENT_LEVELS_SQL),
    ("recent_levels", jobs.recent_levels, mops.RECENT_LEVELS_SQL),
    ("seed_level_flags", jobs.seed_level_flags, mops.SEED_LEVEL_FLAGS_SQL),
    ("check_constraints", jobs.check_constraints, mops.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql))


def test_clean_is_idempotent(spark, odd):
    t = Tables(spark, odd)
    once = vops.clean_profiles(t.float_profiles, t.float_files).cache()
    twice = vops.clean_profiles(once, t.float_files)
    assert sorted(r.id for r in once.collect()) == sorted(r.id for r in twice.collect())


def test_cascade_keeps_null_and_dangling_links(spark, odd):
    t = Tables(spark, odd)
    levels = cascade_changes(spark, odd)
    kept = vops.clean_profiles(t.float_profiles, t.float_files)
    gone = vops.removed_ids(t.float_profiles, kept)
    want = t.float_levels.join(gone.withColumnRenamed("id", "profile_id"), "profile_id", "left_anti")
    assert sorted(r.id for r in levels.select("id").collect()) == sorted(r.id for r in want.select("id").collect())
    dangling = t.float_levels.join(t.float_profiles.select(F.col("id").alias("profile_id")), "profile_id",
                                   "left_anti")
    assert dangling.join(levels.select("id"), "id", "left_anti").count() == 0


def test_refresh_is_incremental(spark, small):
    t = Tables(spark, small)
    first = mops.refresh_recent_levels(None, t.float_profiles, t.float_levels, "2024-01-15").cache()
    second = mops.refresh_recent_levels(first, t.float_profiles, t.float_levels, "2024-02-01")
    direct = mops.refresh_recent_levels(None, t.float_profiles, t.float_levels, "2024-02-01")
    assert sorted(second.collect()) == sorted(direct.collect())


def test_get_or_create_keys_null_matches_null(spark):
    dim = spark.createDataFrame([(1, "ALPHA"), (2, None)], "id long, name string")
    incoming = spark.createDataFrame([("ALPHA",), (None,), ("BETA",), ("BETA",)], "name string")
    new_dim, keyed = mops.get_or_create_keys(dim, incoming, ["name"])
    ids = {r.name: r.id for r in keyed.collect()}
    assert ids["ALPHA"] == 1 and ids[None] == 2 and ids["BETA"] > 2
    assert new_dim.count() == 3
    again, _ = mops.get_or_create_keys(new_dim, incoming, ["name"])
    assert again.count() == 3
