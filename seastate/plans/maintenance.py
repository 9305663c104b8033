"""Profile cleaning and table maintenance jobs over a data set folder.

Each job writes the new contents of the tables it changes to fresh folders
under the shared checkpoint root and returns the stored main table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.timecols import DEFAULT_AS_OF
from seastate.operators import maintenance as mops
from seastate.operators import repair
from seastate.operators import versions as vops
from seastate.operators.profile_tests import quality_flags
from seastate.plans.io import publish
from seastate.session import run_folder
from seastate.sources.tables import Tables


def duplicate_profile_keys(spark: SparkSession, folder: str) -> DataFrame:
    return vops.duplicate_profile_keys(Tables(spark, folder).float_profiles)


def superseded_keys(spark: SparkSession, folder: str) -> DataFrame:
    return vops.superseded_keys(Tables(spark, folder).float_profiles)


def _publish_profiles_and_levels(spark: SparkSession, job: str, t: Tables, kept: DataFrame) -> DataFrame:
    """Write kept profiles, then the levels with the removed profiles' levels cascaded away."""
    root = run_folder(spark, job)
    stored = publish(kept, f"{root}/float_profiles")
    gone = vops.removed_ids(t.float_profiles, stored)
    publish(mops.cascade_delete(t.float_levels, "profile_id", gone), f"{root}/float_levels")
    return stored


def drop_superseded_realtime(spark: SparkSession, folder: str) -> DataFrame:
    """Remove superseded real-time profiles and their levels."""
    t = Tables(spark, folder)
    return _publish_profiles_and_levels(spark, "drop_superseded_realtime", t,
                                        vops.drop_superseded_realtime(t.float_profiles))


def keep_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest version of each repeated profile key; remove the others' levels."""
    t = Tables(spark, folder)
    return _publish_profiles_and_levels(spark, "keep_latest_version", t,
                                        vops.keep_latest_version(t.float_profiles, t.float_files))


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaning steps; the cleaned profile table and its levels go to a new location."""
    t = Tables(spark, folder)
    return _publish_profiles_and_levels(spark, "clean_profiles", t,
                                        vops.clean_profiles(t.float_profiles, t.float_files))


def refresh_recent_levels(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          current: DataFrame | None = None) -> DataFrame:
    """Rebuild the recent-levels table and replace it with the new contents."""
    t = Tables(spark, folder)
    new = mops.refresh_recent_levels(current, t.float_profiles, t.float_levels, as_of)
    return publish(new, f"{run_folder(spark, 'refresh_recent_levels')}/levels_recent")


def recent_levels(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    table = mops.qualifying_recent_levels(t.float_profiles, t.float_levels, as_of)
    return mops.recent_levels(table, t.float_profiles, as_of)


def seed_level_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Write the level-flags table with an empty flag row for every level."""
    flags = mops.seed_level_flags(Tables(spark, folder).float_levels)
    return publish(flags, f"{run_folder(spark, 'seed_level_flags')}/level_flags")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return mops.check_constraints(Tables(spark, folder))


def evaluate_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Test every float level and cast sample; write one flag table for each."""
    t = Tables(spark, folder)
    root = run_folder(spark, "evaluate_quality_flags")
    levels = publish(quality_flags(t.float_levels, "profile_id"), f"{root}/level_flags")
    samples = publish(quality_flags(t.cast_samples, "station_id"), f"{root}/cast_flags")
    return (levels.select(F.lit("float_levels").alias("table_name"), "*")
            .unionByName(samples.select(F.lit("cast_samples").alias("table_name"), "*")))


def merge_file_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger with one entry per file name and the profiles linked to those entries."""
    t = Tables(spark, folder)
    root = run_folder(spark, "merge_file_entries")
    replaced = publish(repair.replaced_entries(t.float_files), f"{root}/replaced_entries")
    publish(t.float_files.join(replaced, "id", "left_anti"), f"{root}/float_files")
    return publish(repair.relink_profiles(t.float_profiles, replaced), f"{root}/float_profiles").select("id", "file_id")


def remove_orphans(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all tables without rows whose parent is gone; return the removed rows.

    Tables are cleaned from the top down, each against its parent's cleaned version.
    """
    t = Tables(spark, folder)
    root = run_folder(spark, "remove_orphans")
    clean, removed = {}, []
    for table, own_id, link, parent, key in repair.LINKS:
        kept, gone = repair.split_orphans(getattr(t, table), link, clean.get(parent, getattr(t, parent)), key)
        clean[table] = publish(kept, f"{root}/{table}")
        removed.append(gone.select(F.lit(table).alias("table_name"), F.col(own_id).cast("bigint").alias("id"),
                                   F.col(link).cast("bigint").alias("parent_id")))
    publish(mops.refresh_recent_levels(None, clean["float_profiles"], clean["float_levels"], as_of), f"{root}/levels_recent")
    publish(mops.seed_level_flags(clean["float_levels"]), f"{root}/level_flags")
    return reduce(DataFrame.unionByName, removed)
