"""Incremental loads: landed float files and weather reports as file streams.

Float files: every micro-batch loads its new files by the rules of
``load_profiles`` against the ledger as it stands (the initial ledger plus the
rows of earlier batches), publishes ledger, profile, level and reject rows for
the batch, and then records which real-time profiles are now superseded.  Only
keys touched by the batch can change that: an old real-time row meets a new
delayed-mode key, or a new real-time row meets any delayed-mode key.  The
removals are kept as a tombstone table that readers anti-join (profiles by id,
levels by profile id), so no batch rewrites the large tables.  When a later part of a file
fails, its earlier rows are withdrawn in the same way.

Weather reports: every batch adds its parsed records with their fetch time and line
number, one per (station, datetime).  Parts are merged from time to time and at the end, by
those two, so the result is the same whatever the batch boundaries and has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import ingest as ingest_ops
from seastate.operators import weather as weather_ops
from seastate.operators.versions import CYCLE_KEY, superseded_ids
from seastate.plans.table_store import TableStore
from seastate.session import run_folder
from seastate.sources import weather_reports
from seastate.sources.landed import basename, failure_reason
from seastate.sources.tables import Tables, with_arrival
from seastate.streaming.common import read_batches, run_stream, table_stream, write_batch

STREAM_PROFILE_COLUMNS = ["platform", "cycle", "datetime", "data_mode", "latitude", "longitude",
                          "origin_path", "profile_id"]


def _profiles_view(spark: SparkSession, initial: DataFrame, root: str) -> DataFrame:
    """Profile rows (id, key, mode, position, origin) as stored after the last batch, removals applied."""
    base = initial.select("id", *CYCLE_KEY, "data_mode", "latitude", "longitude",
                          F.lit(None).cast("string").alias("origin_path"),
                          F.col("id").alias("profile_id"))
    added = read_batches(spark, root, "float_profiles_added")
    if added is None:
        return base
    base = base.unionByName(added.select("id", *CYCLE_KEY, "data_mode", "latitude", "longitude",
                                         "origin_path", F.lit(None).cast("long").alias("profile_id")))
    return base.join(removed_profiles(spark, root), "id", "left_anti")


def removed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Ids of profiles that a reader must leave out: superseded ones, and those of withdrawn files."""
    superseded = (spark.read.parquet(f"{root}/removed_profiles").groupBy("id")
                  .agg(F.max_by("superseded", "batch_id").alias("superseded")).filter("superseded"))
    return superseded.select("id").unionByName(spark.read.parquet(f"{root}/withdrawn").select("id"))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that the stream added and did not withdraw later."""
    withdrawn = (spark.read.parquet(f"{root}/withdrawn").groupBy("basename").agg(F.max("batch_id").alias("last")))
    files = spark.read.parquet(f"{root}/float_files_added").join(withdrawn, "basename", "left")
    return files.filter("last IS NULL OR batch_id > last").drop("last", "batch_id")


# Buckets of the compact name and key tables kept by the stream.  A batch reads only the
# buckets its own files and platforms fall in (partition pruning on the bucket).
NAME_BUCKETS = 64
KEY_BUCKETS = 64


def _bucket(c: str, n: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(n))


def _write_bucketed(df: DataFrame, root: str, table: str, batch_id: int, bucket: str) -> None:
    df.write.mode("overwrite").partitionBy(bucket).parquet(f"{root}/{table}/batch_id={batch_id}")


def _in_buckets(table: DataFrame, wanted: DataFrame, bucket: str) -> DataFrame:
    """Rows of ``table`` in the buckets listed by ``wanted``.

    The bucket numbers are read to the driver - at most ``NAME_BUCKETS`` or
    ``KEY_BUCKETS`` small integers - and filter the partition column, so the
    scan reads only those partitions.
    """
    buckets = sorted(r[0] for r in wanted.select(bucket).distinct().collect())
    return table.filter(F.col(bucket).isin(buckets))


def _superseded_states(existing: DataFrame, added: DataFrame, withdrawn: DataFrame, sweep: bool) -> DataFrame:
    """``id, superseded`` of the real-time profiles whose state the batch may change.

    A withdrawn delayed-mode profile gives back the real-time ones that only it had superseded.
    """
    gone = superseded_ids(existing, added, sweep).withColumn("superseded", F.lit(True))
    if sweep:  # the first batch has nothing to withdraw
        return gone
    freed = superseded_ids(existing, withdrawn).join(superseded_ids(existing.unionByName(added), added.limit(0), True), "id", "left_anti")
    return gone.unionByName(freed.withColumn("superseded", F.lit(False)))


def stream_ingest(spark: SparkSession, folder: str, root: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Load the folder's landed files as a stream; return the profile table after the last batch.

    A file fails as a whole, also when its rows arrive over several batches: a failing row withdraws
    what the file loaded before, and rows that come later don't load.

    Besides the per-batch ledger, profile, level, failed-file and removal parts, the
    stream keeps two compact tables partitioned by bucket: ``known_names``
    (ledger names, with the profiles of files that the stream loaded) and ``profile_keys`` (id, key, mode).
    The first batch seeds them from the stored ledger and profiles; later batches read only the
    buckets they touch, so a batch's cost follows its own size, not the table's.
    """
    root = root or run_folder(spark, "stream_ingest")
    t = Tables(spark, folder)
    initial_ledger, initial_profiles = t.float_files, t.float_profiles
    key_cols = ["id", *CYCLE_KEY, "data_mode"]
    name_cols = ["basename", "file_hash", "path", "profile_index", *key_cols]

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = lambda table: spark.read.parquet(f"{root}/{table}/batch_id={batch_id}")
        batch = batch.persist()
        write_batch(failure_reason(batch).filter("reason IS NOT NULL"), root, "failed_files", batch_id)
        names = read_batches(spark, root, "known_names", batch_id)
        if names is None:
            known, fresh = None, batch
            ledger = initial_ledger.select("basename", "file_hash")
            withdrawn = part("failed_files").limit(0).select(*[F.lit(None).cast(kind).alias(c) for c, kind in (
                ("basename", "string"), ("id", "long"), *[(c, initial_profiles.schema[c].dataType) for c in key_cols[1:]])])
        else:
            paths = batch.select("path").distinct()
            failed = read_batches(spark, root, "failed_files", batch_id).join(paths, "path", "left_semi")
            wanted = batch.select(basename("path").alias("basename")) \
                .select(_bucket("basename", NAME_BUCKETS).alias("nbucket"))
            withdrawn = read_batches(spark, root, "withdrawn", batch_id)
            known = _in_buckets(names, wanted, "nbucket").select(name_cols).join(withdrawn.select("id"), "id", "left_anti")
            # A file whose profiles arrive over several batches goes on loading: its name is
            # recorded, but from the same path, so only the profiles that it already gave are skipped.
            here = known.join(paths, "path", "left_semi")
            fresh = (batch.join(here.select("path", "profile_index"), ["path", "profile_index"], "left_anti")
                     .join(failed.select("path"), "path", "left_anti"))
            ledger = known.join(here.select("basename").distinct(), "basename", "left_anti")
            withdrawn = known.join(part("failed_files"), "path", "left_semi").select("basename", *key_cols)
        write_batch(withdrawn, root, "withdrawn", batch_id)
        withdrawn = part("withdrawn")
        fresh = fresh.join(part("failed_files").select("path"), "path", "left_anti")
        write_batch(ingest_ops.files_to_load(fresh, ledger), root, "load_plan", batch_id)
        out = ingest_ops.load_batch(fresh, ledger, plan=part("load_plan"))
        if known is not None:
            out["files"] = out["files"].join(known.select("basename"), "basename", "left_anti").select(out["files"].columns)
        write_batch(out["levels"], root, "float_levels_added", batch_id)
        write_batch(out["profiles"], root, "float_profiles_added", batch_id)
        write_batch(out["files"], root, "float_files_added", batch_id)
        added = part("float_profiles_added").select(*key_cols)
        new_names = part("float_profiles_added").withColumn("path", F.col("origin_path")).select(name_cols)
        keys = read_batches(spark, root, "profile_keys", batch_id)
        if keys is None:
            existing, sweep = initial_profiles.select(*key_cols), True
            new_names = new_names.unionByName(initial_ledger.select("basename", "file_hash"), allowMissingColumns=True)
            new_keys = added.unionByName(existing)
        else:
            wanted = added.unionByName(withdrawn.select(key_cols)).select(_bucket("platform", KEY_BUCKETS).alias("kbucket"))
            out_of_use = spark.read.parquet(f"{root}/withdrawn").filter(F.col("batch_id") <= batch_id).select("id")
            existing, sweep = _in_buckets(keys, wanted, "kbucket").select(*key_cols).join(out_of_use, "id", "left_anti"), False
            new_keys = added
        write_batch(_superseded_states(existing, added, withdrawn.select(key_cols), sweep), root, "removed_profiles", batch_id)
        _write_bucketed(new_names.withColumn("nbucket", _bucket("basename", NAME_BUCKETS)), root,
                        "known_names", batch_id, "nbucket")
        _write_bucketed(new_keys.withColumn("kbucket", _bucket("platform", KEY_BUCKETS)), root,
                        "profile_keys", batch_id, "kbucket")
        batch.unpersist()

    landed = with_arrival(table_stream(spark, folder, "landed_profiles", max_files))
    run_stream(landed, handle, f"{root}/_checkpoint")
    return _profiles_view(spark, initial_profiles, root).select(*STREAM_PROFILE_COLUMNS)


# Parts of the record table that batches may add before they are merged into one.
MOST_PARTS = 8


def merge_parts(store: TableStore, most: int) -> None:
    """Merge the record table once it has more than ``most`` parts, so that reading it needs no merge."""
    if len(store.parts("weather_records")) > most:
        store.commit(whole={"weather_records": weather_ops.merged_records(store.read("weather_records"))})


def stream_weather_ingest(spark: SparkSession, folder: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Ingest the folder's weather reports as a stream; return the merged record store."""
    root = root or run_folder(spark, "stream_weather_ingest")
    store = TableStore(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = weather_ops.merged_records(weather_ops.observation_records(batch))
        store.commit(added={"weather_records": records, "stations": weather_ops.latest_station_state(batch)}, label=f"batch {batch_id}")
        merge_parts(store, MOST_PARTS)

    reports = weather_reports.with_arrival(table_stream(spark, folder, "weather_reports", max_files))
    run_stream(reports, handle, f"{root}/_checkpoint")
    merge_parts(store, 1)
    return store.read("weather_records").select("station", "datetime", *weather_ops.MEASURE_COLUMNS)


def stored_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station table of a weather stream: per code, the row of the latest fetch."""
    rows = TableStore(spark, root).read("stations")
    order = [c for c in ("fetched_at", "_arrival") if c in rows.columns]
    fields = [c for c in weather_ops.STATION_COLUMNS if c != "code"]
    return (rows.groupBy("code").agg(F.max(F.struct(*order, *fields)).alias("s"))
            .select("code", *[F.col(f"s.{c}").alias(c) for c in fields]))


def _stream_ingest_sql() -> str:
    from seastate.sources.landed import LOAD_PROFILES_SQL

    loaded = LOAD_PROFILES_SQL.replace(
        "SELECT path, profile_index,", "SELECT path AS origin_path, profile_index,", 1)
    return f"""
WITH loaded AS ({loaded}),
whole AS (
  SELECT platform, cycle, datetime, data_mode, latitude, longitude, CAST(NULL AS VARCHAR) AS origin_path,
         id AS profile_id FROM float_profiles
  UNION ALL
  SELECT platform, cycle, datetime, data_mode, latitude, longitude, origin_path, CAST(NULL AS BIGINT)
  FROM loaded)
SELECT * FROM whole w
WHERE NOT (coalesce(w.data_mode = 'R', false) AND EXISTS (
  SELECT 1 FROM whole d WHERE d.data_mode = 'D' AND d.platform = w.platform AND d.datetime = w.datetime
                          AND d.cycle = w.cycle))
"""


# DuckDB statement of the stream's end state (a single batch of the whole landing).
STREAM_INGEST_SQL = _stream_ingest_sql()
