"""From raw float archives to stored ledger, profile and level tables, run after run.

Each run adds one part (``run=...``) to every table under ``root`` and writes its ledger part
last.  Readers and later runs trust only runs that have one, so a run that was stopped leaves
nothing behind that counts, and its files load again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import ingest as ops
from seastate.operators import maintenance as mops
from seastate.operators import versions as vops
from seastate.plans.io import publish
from seastate.session import checkpoint_root
from seastate.sources import landed as dec
from seastate.sources.float_files import archive_members, scan_files
from seastate.sources.tables import Tables

LEVEL_COLUMNS = [f"{m}{s}" for m in ("pressure", "temperature", "salinity") for s in ("", "_qc", "_adjusted", "_adjusted_qc")]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_plan(landed: DataFrame) -> DataFrame:
    """``path, basename, reason``: the first good file of each name, and every failing file with its reason.

    The first is that of the smallest archive name, then path.
    """
    errors = landed.groupBy("path").agg(F.max("error").alias("error"), F.min("archive").alias("archive"))
    judged = dec.failure_reason(landed).join(errors, "path").select(
        "path", "archive", dec.basename("path").alias("basename"), F.coalesce("error", "reason").alias("reason"))
    good = judged.filter("reason IS NULL").groupBy("basename").agg(F.min(F.struct("archive", "path")).alias("first"))
    good = good.select(F.col("first.path").alias("path"), "basename")
    return (good.select("path", "basename", F.lit(None).cast("string").alias("reason"))
            .unionByName(judged.filter("reason IS NOT NULL").drop("archive")))


def complete_archives(names: DataFrame, files: DataFrame, recorded: DataFrame) -> DataFrame:
    """Ledger rows for the archives in ``names`` whose ``files`` (archive, basename) are all recorded."""
    waiting = files.join(recorded, "basename", "left_anti").select("archive")
    return names.join(waiting, "archive", "left_anti").select(
        ops.hash_key("archive", F.col("archive")).alias("id"), F.col("archive").alias("basename"),
        F.lit(None).cast("string").alias("file_hash"), F.lit(None).cast("timestamp").alias("date_creation"),
        F.lit(None).cast("timestamp").alias("date_update"), F.current_timestamp().alias("db_insertion"))


def load_float_archives(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all archives and files that no ledger has; return the levels of all files loaded so far.

    ``root`` holds the tables of all runs; by default it is a folder of its own for each data
    folder, so the next call continues by itself.  A damaged archive loads nothing; it and each
    failing file go to ``rejects`` and are tried again next time.
    """
    t = Tables(spark, folder)
    root = root or f"{checkpoint_root(spark)}/float_archives/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    run = f"run=r{uuid.uuid4().hex}"
    part = lambda table, df: publish(df, f"{root}/{table}/{run}")

    ledger, existing = t.float_files.select("basename"), t.float_profiles
    before = _stored(spark, f"{root}/float_files")
    if before is not None:
        ledger = ledger.unionByName(before.select("basename"))
        existing = existing.unionByName(_loaded_profiles(spark, root), allowMissingColumns=True)
    known = ledger.filter("basename IS NOT NULL").distinct()

    archives = t.float_archives.join(known.withColumnRenamed("basename", "name"), "name", "left_anti")
    members = part("members", archive_members(archives.withColumnRenamed("name", "path")))
    damaged = members.filter("error IS NOT NULL").select("archive", "error")
    files = (members.join(damaged, "archive", "left_anti")
             .withColumns({"basename": dec.basename("path"), "path": F.concat_ws("/", "archive", "path")}))
    landed = part("landed", scan_files(files.join(known, "basename", "left_anti"), mask=True))
    plan = part("load_plan", load_plan(landed))
    batch = ops.load_batch(landed, ledger, plan=plan)

    levels = part("float_levels", batch["levels"])
    profiles = part("float_profiles", batch["profiles"])
    part("level_flags", mops.seed_level_flags(levels))
    part("rejects", batch["rejects"].unionByName(damaged.select(F.col("archive").alias("path"), F.col("error").alias("reason"))))
    keys = ["id", *vops.CYCLE_KEY, "data_mode"]
    part("removed_profiles", vops.superseded_ids(existing.select(*keys), profiles.select(*keys), sweep=True))
    whole = archives.select(F.col("name").alias("archive")).join(damaged, "archive", "left_anti")
    recorded = known.unionByName(plan.filter("reason IS NULL").select("basename"))
    part("float_files", ops.ledger_rows(profiles).unionByName(
        complete_archives(whole, files.select("archive", "basename"), recorded)))

    header = _loaded_profiles(spark, root).select(
        F.col("id").alias("profile_id"), "run", "basename", "platform", "cycle", "data_mode", "datetime", "datetime_qc",
        "latitude", "longitude", "position_qc")
    return spark.read.parquet(f"{root}/float_levels").join(header, ["profile_id", "run"]).select(
        "basename", "level_no", *header.columns[3:], *LEVEL_COLUMNS)


def _loaded_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of finished runs."""
    finished = spark.read.parquet(f"{root}/float_files").select(F.col("id").alias("file_id"), "run")
    return spark.read.parquet(f"{root}/float_profiles").join(finished, ["file_id", "run"], "left_semi")
