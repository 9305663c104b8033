"""Float file ingest jobs over a data set folder.

``load_profiles`` publishes one load as a set of tables under a fresh run
folder, in an order that keeps readers safe: levels, then profiles, then
rejects, and the ledger rows last.  One catalogue entry then adds the run to those
before it, so readers never see half a load, a run that stopped early doesn't count, and the next
run continues from there.  Superseded real-time profiles are then removed from the whole profile
table; their levels are recorded as removed rather than rewritten, because the
level table is by far the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import ingest as ops
from seastate.operators import versions as vops
from seastate.plans.io import publish
from seastate.plans.table_store import TableStore, folder_store
from seastate.session import run_folder
from seastate.sources import landed as dec
from seastate.sources.tables import Tables, with_arrival


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return dec.parse_timestamps(Tables(spark, folder).landed_profiles)


def julian_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return dec.julian_to_timestamp(Tables(spark, folder).landed_profiles)


def mask_fill_values(spark: SparkSession, folder: str) -> DataFrame:
    return dec.mask_fill_values(Tables(spark, folder).landed_profiles)


def decode_char_fields(spark: SparkSession, folder: str) -> DataFrame:
    return dec.decode_char_fields(Tables(spark, folder).landed_profiles)


def explode_levels(spark: SparkSession, folder: str) -> DataFrame:
    return dec.explode_levels(Tables(spark, folder).landed_profiles)


def drop_empty_levels(spark: SparkSession, folder: str) -> DataFrame:
    return dec.drop_empty_levels(Tables(spark, folder).landed_profiles)


def quarantine_failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List failing files with their reason and write them to the rejects table."""
    rejects = dec.quarantine_failed_files(Tables(spark, folder).landed_profiles)
    return publish(rejects, f"{run_folder(spark, 'quarantine_failed_files')}/rejects")


def new_files_by_name(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.new_files_by_name(t.landed_profiles, t.float_files)


def new_files_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.new_files_by_hash(t.landed_profiles, t.float_files)


def ledger_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ledger_duplicates(Tables(spark, folder).float_files)


def archive_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Decide archive completeness and record the complete, unrecorded archives in the ledger."""
    t = Tables(spark, folder)
    root = run_folder(spark, "archive_completion")
    result = publish(ops.archive_completion(t.landed_profiles, t.float_files), f"{root}/archive_completion")
    pending = ops.pending_archives(t.landed_profiles, t.float_files)
    entries = (result.filter("complete").select("archive").join(pending, "archive", "left_semi")
               .select(ops.hash_key("archive", F.col("archive")).alias("id"), F.col("archive").alias("basename"),
                       F.lit(None).cast("string").alias("file_hash"),
                       F.lit(None).cast("timestamp").alias("date_creation"),
                       F.lit(None).cast("timestamp").alias("date_update"),
                       F.current_timestamp().alias("db_insertion")))
    publish(entries, f"{root}/float_files_added")
    return result


def sample_archives(spark: SparkSession, folder: str, n: int = 2, seed: int = 0) -> DataFrame:
    t = Tables(spark, folder)
    return ops.sample_archives(t.landed_profiles, t.float_files, n, seed)


def publish_load(spark: SparkSession, root: str, batch: dict[str, DataFrame],
                 existing_profiles: DataFrame, sweep: bool = True) -> dict[str, DataFrame]:
    """Write one load under ``root`` (ledger last), then record superseded real-time profiles.

    Levels and profiles are written first; the summary and the ledger rows are
    derived from what was stored, so the landed rows are decoded once per table.
    Superseded profiles are written as ids (``removed_profiles``) rather than by
    rewriting the profile table; ``current_profiles`` reads the result.  Without ``sweep``,
    only profiles that this load supersedes are looked for, not those that were so before.
    """
    out = {"levels": publish(batch["levels"], f"{root}/float_levels_added"),
           "profiles": publish(batch["profiles"], f"{root}/float_profiles_added"),
           "rejects": publish(batch["rejects"], f"{root}/rejects")}
    out["summary"] = publish(ops.load_summary(out["profiles"], out["levels"]), f"{root}/loaded")
    out["files"] = publish(ops.ledger_rows(out["profiles"]), f"{root}/float_files_added")
    keys = ["id", *vops.CYCLE_KEY, "data_mode"]
    removed = vops.superseded_ids(existing_profiles.select(*keys), out["profiles"].select(*keys), sweep=sweep)
    out["removed_profiles"] = publish(removed, f"{root}/removed_profiles")
    return out


def current_profiles(spark: SparkSession, root: str, existing_profiles: DataFrame) -> DataFrame:
    """The profile table after a load written under ``root``: stored rows plus added, minus removed."""
    added = spark.read.parquet(f"{root}/float_profiles_added").select(*ops.PROFILE_FIELDS)
    removed = spark.read.parquet(f"{root}/removed_profiles")
    return (existing_profiles.select(*ops.PROFILE_FIELDS).unionByName(added)
            .join(removed.select("id"), "id", "left_anti"))


def profile_store(spark: SparkSession, folder: str) -> TableStore:
    """What the loads of a data folder have added: ``float_files_added``, ``float_profiles_added``,
    ``float_levels_added``, ``removed_profiles``, ``loaded``, and ``rejects`` of every run."""
    return folder_store(spark, "profiles", folder)


def load_profiles(spark: SparkSession, folder: str, ledger: DataFrame | None = None,
                  root: str | None = None) -> DataFrame:
    """Load newly landed files; return one row per (path, profile index) loaded so far.

    A load continues from the earlier ones of its data folder (``profile_store``): it skips the files that
    they recorded and tries again those that failed.  With a ``ledger`` or a ``root`` it stands alone
    instead: it skips what ``ledger`` records (by default the folder's ``float_files``), writes its
    tables under ``root`` and returns what it loaded itself.
    """
    t = Tables(spark, folder)
    store = profile_store(spark, folder) if ledger is None and root is None else None
    earlier = store.read("float_files_added") if store else None
    root = root or run_folder(spark, "load_profiles")
    landed = with_arrival(t.landed_profiles)
    ledger = ledger if ledger is not None else t.float_files
    existing = t.float_profiles
    if earlier is not None:
        ledger = ledger.select("basename").unionByName(earlier.select("basename"))
        keys = ["id", *vops.CYCLE_KEY, "data_mode"]
        existing = existing.select(*keys).unionByName(store.read("float_profiles_added").select(*keys))
    plan = publish(ops.files_to_load(landed, ledger), f"{root}/load_plan")
    batch = ops.load_batch(landed, ledger, plan=plan)
    if earlier is not None:
        batch["rejects"] = batch["rejects"].join(store.read("rejects"), ["path", "reason"], "left_anti")
        if plan.filter("reason IS NULL").isEmpty() and batch["rejects"].isEmpty():
            return store.read("loaded")
    out = publish_load(spark, root, batch, existing, sweep=earlier is None)
    if store is None:
        return out["summary"]
    store.commit(stored={name: f"{root}/{name}" for name in (
        "float_levels_added", "float_profiles_added", "rejects", "loaded", "removed_profiles", "float_files_added")})
    return store.read("loaded")


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    from seastate.sources.listings import archive_listing as listing

    return listing(Tables(spark, folder).pages)


def daily_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from seastate.sources.listings import daily_file_catalog as catalog

    return catalog(Tables(spark, folder).landed_profiles)
