"""From received CTD cast files to stored ledger, cruise, station and sample tables, run after run.

All tables of a run are committed at once, so a run that was stopped leaves nothing behind that counts.
The next run starts from what earlier ones recorded and loads only what is new.  Failing files stay out
of the ledger and are tried again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.ingest import hash_key
from seastate.operators.maintenance import new_key
from seastate.plans.io import publish_new
from seastate.plans.table_store import folder_store
from seastate.sources.cnv import RECEIVED_SERIES, parse_received
from seastate.sources.tables import Tables


def new_receipts(files: DataFrame, recorded: DataFrame) -> DataFrame:
    """``path, file_hash, loads`` of received files that no ledger has; of equal bytes the smallest path loads."""
    known = recorded.select(F.lower(F.trim("file_hash")).alias("file_hash")).filter("file_hash IS NOT NULL").distinct()
    fresh = files.filter("content IS NOT NULL").select("path", F.md5("content").alias("file_hash")).join(known, "file_hash", "left_anti")
    first = fresh.groupBy("file_hash").agg(F.min("path").alias("first"))
    return fresh.join(first, "file_hash").select("path", "file_hash", (F.col("path") == F.col("first")).alias("loads"))


def cast_tables(casts: DataFrame, cruises: DataFrame) -> dict[str, DataFrame]:
    """New rows of the ledger, cruise, station and sample tables for good casts."""
    known = cruises.filter("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("known_id"))
    named = casts.select(F.col("cruise").alias("name")).distinct().join(known, "name", "left")
    named = named.withColumn("cruise_id", F.coalesce("known_id", new_key(["name"])))
    station = hash_key("cast_station", F.col("file_hash"))
    stations = casts.join(named, casts.cruise == named.name).select(
        station.alias("id"), hash_key("cast_file", F.col("file_hash")).alias("file_id"), "cruise_id", "datetime", "latitude", "longitude")
    scans = casts.select(station.alias("station_id"), F.posexplode(F.arrays_zip(*RECEIVED_SERIES)).alias("sample_no", "scan"))
    return {
        "cruises": named.filter("known_id IS NULL").select(F.col("cruise_id").alias("id"), "name"), "cast_stations": stations,
        "cast_samples": scans.select(hash_key("cast_sample", F.col("station_id"), F.col("sample_no")).alias("id"), "station_id",
                                     "sample_no", *[F.col(f"scan.{c}").alias(c) for c in RECEIVED_SERIES]),
        "cast_files": casts.select(hash_key("cast_file", F.col("file_hash")).alias("id"), "path", "file_hash",
                                   F.current_timestamp().alias("insertion_time"))}


def load_cast_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all received cast files that no ledger has; return the scans of all files loaded so far.

    ``root`` holds the tables of all runs; by default each data folder has its own.  ``new_cruise`` tells
    whether the cruise was created by these loads.
    """
    t, store = Tables(spark, folder), folder_store(spark, "cast_files", folder, root)
    ledger, cruises = t.cast_files.select("file_hash"), t.cruises.select("id", "name")
    if (before := store.read("cast_files")) is not None:
        ledger, cruises = ledger.unionByName(before.select("file_hash")), cruises.unionByName(store.read("cruises"))
    fresh = publish_new(spark, "new_receipts", new_receipts(t.cast_files, ledger))
    contents = t.cast_files.select("path", "content").join(fresh.filter("loads").select("path", "file_hash"), "path")
    parsed = publish_new(spark, "parsed_casts", parse_received(contents))
    rejects = fresh.drop("loads").join(parsed.filter("reason IS NOT NULL").select("file_hash", "reason"), "file_hash")
    good = parsed.filter("reason IS NULL")
    added = cast_tables(good, cruises) if before is None or not good.isEmpty() else {}
    store.commit(whole={"rejects": rejects}, added=added)

    created = store.read("cruises").select(F.col("id").alias("cruise_id"), F.col("name").alias("created"))
    old = t.cruises.groupBy(F.col("id").alias("cruise_id")).agg(F.min("name").alias("stored"))
    files = store.read("cast_files").select(F.col("id").alias("file_id"), "path", "file_hash")
    casts = (store.read("cast_stations").join(files, "file_id").join(created, "cruise_id", "left").join(old, "cruise_id", "left")
             .select(F.col("id").alias("station_id"), "path", "file_hash", F.coalesce("created", "stored").alias("cruise"),
                     F.col("created").isNotNull().alias("new_cruise"), "datetime", "latitude", "longitude"))
    return store.read("cast_samples").join(casts, "station_id").select(
        "path", "file_hash", "cruise", "new_cruise", "datetime", "latitude", "longitude", "sample_no", *RECEIVED_SERIES)
