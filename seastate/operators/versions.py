"""Profile versions: repeated business keys, real-time rows superseded by delayed mode.

A float reports a profile first in real-time mode ``R`` and later, reviewed, in
delayed mode ``D``; loaders may also store the same profile twice in one mode.
These operators find and remove the stale rows.  All of them are joins or
aggregations on the business key, which is close to unique, so no key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["platform", "datetime", "cycle", "data_mode"]
CYCLE_KEY = ["platform", "datetime", "cycle"]
REALTIME = "R"
DELAYED = "D"


def duplicate_profile_keys(profiles: DataFrame) -> DataFrame:
    """Business keys held by more than one row; NULL parts group together."""
    return (profiles.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def superseded_keys(profiles: DataFrame) -> DataFrame:
    """(platform, datetime, cycle) present in both modes; as a set operation NULL equals NULL."""
    rt = profiles.filter(F.col("data_mode") == REALTIME).select(*CYCLE_KEY)
    dm = profiles.filter(F.col("data_mode") == DELAYED).select(*CYCLE_KEY)
    return rt.intersect(dm)


def drop_superseded_realtime(profiles: DataFrame) -> DataFrame:
    """Remove real-time rows whose key, by plain equality, also exists in delayed mode.

    One anti-join: the delayed-mode keys carry the literal mode ``R`` as an extra
    join key, so only real-time rows can match, and a NULL key part never does.
    """
    delayed = (profiles.filter(F.col("data_mode") == DELAYED)
               .select(*[F.col(c).alias(f"_d_{c}") for c in CYCLE_KEY])
               .distinct()
               .withColumn("_d_mode", F.lit(REALTIME)))
    cond = [profiles["data_mode"] == delayed["_d_mode"]]
    cond += [profiles[c] == delayed[f"_d_{c}"] for c in CYCLE_KEY]
    return profiles.join(delayed, cond, "left_anti")


def _keys_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose (platform, datetime, cycle) equals a key by plain equality (NULL never matches)."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in CYCLE_KEY]).distinct()
    cond = [rows[c] == k[f"_k_{c}"] for c in CYCLE_KEY]
    return rows.join(k, cond, "left_semi")


def superseded_ids(existing: DataFrame, added: DataFrame, sweep: bool = False) -> DataFrame:
    """Ids of real-time rows superseded once ``added`` joins ``existing`` (both id + key + mode).

    Only keys ``added`` touches are checked: existing real-time rows against the
    new delayed-mode keys, new real-time rows against every delayed-mode key.
    With ``sweep`` the existing rows are also checked against each other, which
    gives the same ids as ``drop_superseded_realtime`` over the union.
    """
    whole = existing.unionByName(added)
    new_d = added.filter(F.col("data_mode") == DELAYED)
    all_d = whole.filter(F.col("data_mode") == DELAYED)
    old_r = _keys_match(existing.filter(F.col("data_mode") == REALTIME), all_d if sweep else new_d)
    new_r = _keys_match(added.filter(F.col("data_mode") == REALTIME), all_d)
    return old_r.select("id").unionByName(new_r.select("id")).distinct()


def update_time(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``_updated``: the file's update time if known, else the profile's own."""
    f = files.select(F.col("id").alias("_file_id"), F.col("date_update").alias("_file_update"))
    return (profiles.join(f, profiles["file_id"] == f["_file_id"], "left")
            .withColumn("_updated", F.coalesce("_file_update", profiles["date_update"]))
            .drop("_file_id", "_file_update"))


def _latest_ids(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """``id`` of the most recently updated row of each complete business key (NULL times last, then larger id).

    The winner is a ``max`` over (has an update time, update time, id): an aggregate that combines
    map-side, so even a key repeated on a large share of the table never gathers in one task.
    """
    stamped = update_time(profiles.filter(_complete()).select("id", "file_id", "date_update", *KEY), files)
    rank = F.struct(F.col("_updated").isNotNull().alias("has"), F.col("_updated").alias("t"), F.col("id"))
    return stamped.groupBy(*KEY).agg(F.max(rank).alias("_w")).select(*KEY, F.col("_w.id").alias("id"))


def _complete() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in KEY])


def _only(profiles: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen rows, and all rows with a NULL key part: they are not versions of anything.  Ids are unique."""
    marked = profiles.join(chosen.select("id", F.lit(True).alias("_chosen")), "id", "left")
    return marked.filter(F.col("_chosen") | ~_complete()).select(profiles.columns)


def keep_latest_version(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Per complete business key, the most recently updated row; rows with a NULL key part all stay."""
    return _only(profiles, _latest_ids(profiles, files))


def clean_profiles(profiles: DataFrame, files: DataFrame) -> DataFrame:
    """Superseded real-time rows removed, then the latest version of each repeated key kept.

    Both rules are decided on one row per business key, so the profiles are read twice: for these
    rows, and for the result.
    """
    cycle = Window.partitionBy(*CYCLE_KEY)  # as many rows as there are modes
    latest = _latest_ids(profiles, files).withColumn("_delayed", F.max(F.col("data_mode") == DELAYED).over(cycle))
    return _only(profiles, latest.filter((F.col("data_mode") != REALTIME) | ~F.col("_delayed")))


def removed_ids(before: DataFrame, after: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids present in ``before`` and absent from ``after``."""
    return before.select(id_col).join(after.select(id_col), id_col, "left_anti")


# DuckDB statements of the same rules.
DUPLICATE_PROFILE_KEYS_SQL = """
SELECT platform, datetime, cycle, data_mode, count(*) AS n
FROM float_profiles GROUP BY platform, datetime, cycle, data_mode HAVING count(*) > 1
"""

SUPERSEDED_KEYS_SQL = """
SELECT platform, datetime, cycle FROM float_profiles WHERE data_mode = 'R'
INTERSECT
SELECT platform, datetime, cycle FROM float_profiles WHERE data_mode = 'D'
"""

DROP_SUPERSEDED_REALTIME_SQL = """
SELECT * FROM float_profiles p
WHERE NOT (coalesce(p.data_mode = 'R', false) AND EXISTS (
  SELECT 1 FROM float_profiles d
  WHERE d.data_mode = 'D' AND d.platform = p.platform AND d.datetime = p.datetime AND d.cycle = p.cycle))
"""


def _keep_latest_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
u AS (SELECT src.*, coalesce(f.date_update, src.date_update) AS _updated
      FROM src LEFT JOIN float_files f ON f.id = src.file_id),
r AS (SELECT id, row_number() OVER (PARTITION BY platform, datetime, cycle, data_mode
                                    ORDER BY _updated DESC NULLS LAST, id DESC) AS rn
      FROM u WHERE platform IS NOT NULL AND datetime IS NOT NULL AND cycle IS NOT NULL
                   AND data_mode IS NOT NULL)
SELECT * FROM src
WHERE platform IS NULL OR datetime IS NULL OR cycle IS NULL OR data_mode IS NULL
   OR id IN (SELECT id FROM r WHERE rn = 1)
"""


KEEP_LATEST_VERSION_SQL = _keep_latest_sql("SELECT * FROM float_profiles")
CLEAN_PROFILES_SQL = _keep_latest_sql(DROP_SUPERSEDED_REALTIME_SQL)
