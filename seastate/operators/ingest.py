"""Float file ingest: which landed files are new, which fail, and the rows they load.

The ledger (``float_files``) records every loaded file or archive by basename.
A landed file loads once: it is skipped when its basename is already recorded,
only the smallest path loads among new files sharing a basename, and a file
that fails to decode loads nothing and stays out of the ledger, so a later run
retries it.  Keys of new rows are 64-bit hashes of their natural keys, so a
retried task or a rerun writes the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.timecols import MEASURE_FILL, plus_days
from seastate.sources import landed as dec

# Profile columns of the stored profile table filled by a load.
PROFILE_FIELDS = ["id", "file_id", "platform", "cycle", "data_centre", "dc_reference", "data_mode",
                  "inst_reference", "datetime", "date_creation", "date_update", "latitude",
                  "longitude", "datetime_qc", "position_qc", "gmaoa_qc"]
LEVEL_FIELDS = ["id", "profile_id", "level_no"] + [
    f"{m}{s}" for m in ("pressure", "temperature", "salinity")
    for s in ("", "_qc", "_adjusted", "_adjusted_qc", "_adjusted_error")]
LANDED_TO_LEVEL = {"pres": "pressure", "temp": "temperature", "psal": "salinity"}
def hash_key(kind: str, *parts: Column) -> Column:
    """Deterministic 63-bit id of a row of ``kind`` from its natural key, bit 62 set.

    The kind is hashed in too, so rows of different kinds never share an id.
    """
    h = F.xxhash64(F.lit(kind), *parts)
    return F.shiftrightunsigned(h, 1).bitwiseOR(F.lit(1 << 62))


def landed_files(landed: DataFrame) -> DataFrame:
    """Distinct landed paths with their basename."""
    return landed.select("path").distinct().withColumn("basename", dec.basename("path"))


def new_files_by_name(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed paths whose basename the ledger has not recorded (exact, case-sensitive)."""
    known = ledger.select("basename").filter(F.col("basename").isNotNull()).distinct()
    return landed_files(landed).join(known, "basename", "left_anti").select("path", "basename")


def _norm_hash(c) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def new_files_by_hash(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One landed path (the smallest) per content hash the ledger has not recorded."""
    known = (ledger.select(_norm_hash("file_hash").alias("_h")).filter(F.col("_h").isNotNull())
             .distinct())
    files = landed.select("path", "file_hash").distinct().withColumn("_h", _norm_hash("file_hash"))
    return (files.join(known, "_h", "left_anti")
            .groupBy("_h").agg(F.min(F.struct("path", "file_hash")).alias("f"))
            .select(F.col("f.path").alias("path"), F.col("f.file_hash").alias("file_hash")))


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Basenames recorded more than once, with first and last insertion times."""
    return (ledger.filter(F.col("basename").isNotNull()).groupBy("basename")
            .agg(F.count(F.lit(1)).alias("n"), F.min("db_insertion").alias("first_insertion"),
                 F.max("db_insertion").alias("last_insertion"))
            .filter(F.col("n") > 1))


def archive_completion(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed archive: members, members that neither loaded before nor decode, completeness."""
    members = (landed.filter(F.col("archive").isNotNull()).select("archive", "path").distinct()
               .withColumn("basename", dec.basename("path")))
    known = ledger.select("basename").filter(F.col("basename").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    reasons = dec.failure_reason(landed.filter(F.col("archive").isNotNull()))
    ok = F.coalesce(F.col("_known"), F.lit(False)) | F.col("reason").isNull()
    return (members.join(known, "basename", "left").join(reasons, "path", "left")
            .groupBy("archive")
            .agg(F.count(F.lit(1)).alias("members"), F.sum(F.when(~ok, 1).otherwise(0)).cast("bigint")
                 .alias("failed"))
            .withColumn("complete", F.col("failed") == 0))


def pending_archives(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    known = ledger.select(F.col("basename").alias("archive")).filter(F.col("archive").isNotNull())
    return (landed.select("archive").filter(F.col("archive").isNotNull()).distinct()
            .join(known, "archive", "left_anti"))


def sample_archives(landed: DataFrame, ledger: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """``n`` pending archives drawn without replacement, reproducible for a seed.

    Each archive gets a pseudo-random rank from a hash of (seed, name); the
    ``n`` smallest are taken, a top-k that keeps only ``n`` rows per task.
    """
    return (pending_archives(landed, ledger)
            .orderBy(F.xxhash64(F.lit(seed), F.col("archive")), "archive")
            .limit(n))


def one_row_per_profile(landed: DataFrame) -> DataFrame:
    """One landed row per (path, profile index).

    Identical copies collapse first in an aggregate over all fields, which
    combines map-side however often a file was landed; if different contents
    remain for one profile index, the most complete (fewest NULL fields) is
    kept, then the first stored (when ``_arrival`` is present).  The window is
    partitioned by (path, profile index) and sees only those distinct variants.
    """
    fields = [c for c in landed.columns if c != "_arrival"]
    if "_arrival" in landed.columns:
        variants = landed.groupBy(*fields).agg(F.min("_arrival").alias("_arrival"))
    else:
        variants = landed.dropDuplicates(fields)
    filled = sum(F.col(c).isNotNull().cast("int") for c in fields)
    order = [F.col("_filled").desc()] + ([F.col("_arrival").asc()] if "_arrival" in landed.columns else [])
    order += [F.col(c).asc_nulls_last() for c in ("file_hash", "archive")]
    w = Window.partitionBy("path", "profile_index").orderBy(*order)
    return (variants.withColumn("_filled", filled).withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_filled", "_rank"))


def files_to_load(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """New paths that decode, one per basename (the smallest path), with the failed ones apart.

    Returns (path, basename, reason) for every new candidate path; ``reason``
    is NULL for the paths that load.
    """
    new = new_files_by_name(landed, ledger)
    first = new.groupBy("basename").agg(F.min("path").alias("path"))
    reasons = dec.failure_reason(landed.join(first.select("path"), "path", "left_semi"))
    return first.join(reasons, "path", "left")


def decoded_profiles(rows: DataFrame) -> DataFrame:
    """Landed rows of loading files as profile fields (one row per path, profile index)."""
    ref = dec.reference_time(rows)
    return rows.select(
        "path", "basename", "profile_index", "file_hash",
        dec.platform_number(F.col("platform_number")).alias("platform"),
        F.col("cycle_number").alias("cycle"),
        *[F.trim(F.col(c)).alias(c) for c in dec.TEXT_FIELDS],
        plus_days(ref, F.col("juld")).alias("datetime"),
        dec.parse_compact(F.col("date_creation")).alias("date_creation"),
        dec.parse_compact(F.col("date_update")).alias("date_update"),
        F.when(F.col("latitude") != F.lit(MEASURE_FILL), F.col("latitude")).alias("latitude"),
        F.when(F.col("longitude") != F.lit(MEASURE_FILL), F.col("longitude")).alias("longitude"),
        dec.digit(F.trim(F.col("position_qc"))).alias("position_qc"),
        dec.digit(F.trim(F.col("juld_qc"))).alias("datetime_qc"))


def decoded_levels(rows: DataFrame) -> DataFrame:
    """One level per pressure index; in multi-profile files, indices without a temperature are dropped."""
    idx = F.explode(dec._indices(F.coalesce(F.size("pres"), F.lit(0))))
    exploded = rows.select("*", idx.alias("level_no"))
    i = F.col("level_no")
    cols = []
    for src, dst in LANDED_TO_LEVEL.items():
        cols += [dec.masked(F.get(F.col(src), i)).alias(dst),
                 dec.digit(F.substring(F.col(f"{src}_qc"), i + 1, 1)).alias(f"{dst}_qc"),
                 dec.masked(F.get(F.col(f"{src}_adjusted"), i)).alias(f"{dst}_adjusted"),
                 dec.digit(F.substring(F.col(f"{src}_adjusted_qc"), i + 1, 1)).alias(f"{dst}_adjusted_qc"),
                 dec.masked(F.get(F.col(f"{src}_adjusted_error"), i)).alias(f"{dst}_adjusted_error")]
    raw_temp = F.get(F.col("temp"), i)
    keep = raw_temp.isNotNull() & (raw_temp != F.lit(MEASURE_FILL))
    return (exploded.filter(~dec.is_multi_profile("path") | keep)
            .select("path", "profile_index", "level_no", *cols))


def load_batch(landed: DataFrame, ledger: DataFrame, loaded_at: Column | None = None,
               plan: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rows one load adds: ledger, profiles, levels, rejects, and a per-profile summary.

    Failures are judged on all landed rows, and rows of recorded or failing files are dropped
    before copies are reduced to one per (path, profile index).  ``plan`` may pass in an
    already stored ``files_to_load`` result so it is not recomputed for every
    output.  Nothing here is written; ``seastate.plans.ingest`` publishes the
    frames in a safe order.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    plan = plan if plan is not None else files_to_load(landed, ledger)
    good = plan.filter(F.col("reason").isNull()).select("path", "basename")
    rejects = plan.filter(F.col("reason").isNotNull()).select("path", "reason")
    take = one_row_per_profile(landed.join(good, "path", "inner"))
    profiles = decoded_profiles(take)
    file_id = hash_key("file", F.col("basename"))
    profile_id = hash_key("profile", F.col("path"), F.col("profile_index"))
    levels = decoded_levels(take).withColumn("profile_id", profile_id) \
        .withColumn("id", hash_key("level", F.col("profile_id"), F.col("level_no")))
    profile_rows = profiles.select(
        profile_id.alias("id"), file_id.alias("file_id"), "platform", "cycle", "data_centre",
        "dc_reference", "data_mode", "inst_reference", "datetime", "date_creation", "date_update",
        "latitude", "longitude", F.col("datetime_qc").cast("smallint"),
        F.col("position_qc").cast("smallint"), F.lit(None).cast("boolean").alias("gmaoa_qc"),
        F.col("path").alias("origin_path"), "profile_index", "basename", "file_hash")
    return {"files": ledger_rows(profile_rows, loaded_at), "profiles": profile_rows,
            "levels": levels.select(*LEVEL_FIELDS), "rejects": rejects,
            "summary": load_summary(profile_rows, levels)}


def ledger_rows(profile_rows: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One ledger row per loaded file, from the file's loaded profile rows."""
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    return (profile_rows.groupBy("file_id", "basename")
            .agg(F.min("file_hash").alias("file_hash"), F.min("date_creation").alias("date_creation"),
                 F.max("date_update").alias("date_update"))
            .select(F.col("file_id").alias("id"), "basename", "file_hash", "date_creation", "date_update",
                    loaded_at.alias("db_insertion")))


def load_summary(profile_rows: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per loaded (path, profile index) with its decoded header and level count."""
    counts = levels.groupBy("profile_id").agg(F.count(F.lit(1)).cast("int").alias("n_levels"))
    return (profile_rows.join(counts, profile_rows["id"] == counts["profile_id"], "left")
            .select(F.col("origin_path").alias("path"), "profile_index", "platform", "cycle", "data_mode",
                    "datetime", "latitude", "longitude", "position_qc", "datetime_qc",
                    F.coalesce("n_levels", F.lit(0)).cast("int").alias("n_levels")))


# DuckDB statements of the file selection rules.
NEW_FILES_BY_NAME_SQL = """
SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS basename FROM landed_profiles
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT basename FROM float_files WHERE basename IS NOT NULL)
"""

NEW_FILES_BY_HASH_SQL = """
WITH f AS (SELECT DISTINCT path, file_hash, lower(trim(file_hash)) AS h FROM landed_profiles),
n AS (SELECT * FROM f WHERE h NOT IN (SELECT lower(trim(file_hash)) FROM float_files
                                      WHERE file_hash IS NOT NULL))
SELECT arg_min(path, path) AS path, arg_min(file_hash, path) AS file_hash FROM n GROUP BY h
"""

LEDGER_DUPLICATES_SQL = """
SELECT basename, count(*) AS n, min(db_insertion) AS first_insertion, max(db_insertion) AS last_insertion
FROM float_files WHERE basename IS NOT NULL GROUP BY basename HAVING count(*) > 1
"""
