"""Repairing stored tables: rows whose parent is gone, and files that the ledger lists more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Child table, its own id, its link, and the parent table and key; parents come before their children.
LINKS = [
    ("float_profiles", "id", "file_id", "float_files", "id"),
    ("float_levels", "id", "profile_id", "float_profiles", "id"),
    ("callsigns", "ship_id", "ship_id", "ships", "imono"),
    ("cast_stations", "id", "cruise_id", "cruises", "id"),
    ("cast_samples", "id", "station_id", "cast_stations", "id"),
    ("cast_sample_flags", "id", "id", "cast_samples", "id"),
]


def split_orphans(child: DataFrame, link: str, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``child`` as the rows that stay and the rows whose non-NULL link has no row in ``parent``."""
    keys = parent.select(F.col(key).alias(link)).filter(F.col(link).isNotNull())
    linked = child.filter(F.col(link).isNotNull())
    kept = linked.join(keys, link, "left_semi").select(child.columns).unionByName(child.filter(F.col(link).isNull()))
    return kept, linked.join(keys, link, "left_anti").select(child.columns)


def replaced_entries(files: DataFrame) -> DataFrame:
    """``id, stays``: each dropped ledger entry and the entry of the same file name that stays.

    The entry inserted last stays, on ties the one with the larger id.  Entries without a name
    are never dropped.
    """
    named = files.filter(F.col("basename").isNotNull()).select("basename", "id", "db_insertion")
    newest = (named.groupBy("basename").agg(F.max(F.struct("db_insertion", "id")).alias("newest"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).select("basename", F.col("newest.id").alias("stays")))
    return named.join(newest, "basename").filter(F.col("id") != F.col("stays")).select("id", "stays")


def relink_profiles(profiles: DataFrame, replaced: DataFrame) -> DataFrame:
    """``profiles`` with links to dropped ledger entries moved to the entries that stay."""
    moved = replaced.select(F.col("id").alias("file_id"), "stays")
    return (profiles.join(moved, "file_id", "left")
            .withColumn("file_id", F.coalesce("stays", "file_id")).select(profiles.columns))


MERGE_FILE_ENTRIES_SQL = """
WITH r AS (SELECT id, first_value(id) OVER (PARTITION BY basename ORDER BY db_insertion DESC, id DESC) AS stays
           FROM float_files WHERE basename IS NOT NULL)
SELECT p.id, coalesce(r.stays, p.file_id) AS file_id FROM float_profiles p LEFT JOIN r ON r.id = p.file_id
"""

REMOVE_ORPHANS_SQL = """
WITH p AS (SELECT * FROM float_profiles WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT id FROM float_files)),
l AS (SELECT * FROM float_levels WHERE profile_id IS NOT NULL
      AND (profile_id NOT IN (SELECT id FROM float_profiles) OR profile_id IN (SELECT id FROM p))),
c AS (SELECT * FROM callsigns WHERE ship_id IS NOT NULL AND ship_id NOT IN (SELECT imono FROM ships)),
t AS (SELECT * FROM cast_stations WHERE cruise_id IS NOT NULL AND cruise_id NOT IN (SELECT id FROM cruises)),
s AS (SELECT * FROM cast_samples WHERE station_id NOT IN (SELECT id FROM cast_stations) OR station_id IN (SELECT id FROM t)),
f AS (SELECT * FROM cast_sample_flags WHERE id NOT IN (SELECT id FROM cast_samples) OR id IN (SELECT id FROM s))
SELECT 'float_profiles' AS table_name, id, file_id AS parent_id FROM p
UNION ALL SELECT 'float_levels', id, profile_id FROM l
UNION ALL SELECT 'callsigns', ship_id, ship_id FROM c
UNION ALL SELECT 'cast_stations', id, cruise_id FROM t
UNION ALL SELECT 'cast_samples', id, station_id FROM s
UNION ALL SELECT 'cast_sample_flags', id, id FROM f
"""
