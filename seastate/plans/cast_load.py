"""Loading CTD cast files: ledger by content hash, cruise found or created by name, station, samples.

One new file gives one ledger row, one station and its samples.  A file whose
content hash (trimmed, case-insensitive) is already recorded is skipped; of
identical new files only the smallest path loads.  Cruise ids are found by
name with NULL matching NULL, and missing cruises are added.  Depth,
conductivity, potential temperature and flags are not in cast files and stay
NULL.  Tables are written ledger last, so a reader trusting the ledger never
sees half a load, and a rerun over the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.ingest import hash_key
from seastate.operators.maintenance import get_or_create_keys
from seastate.plans.io import publish
from seastate.session import run_folder
from seastate.sources import cnv

SAMPLE_SERIES = ["time_s", "pressure", "temperature", "salinity"]
LEDGER_COLUMNS = ["id", "file_hash", "filename", "path", "db_insertion"]


def new_casts(scanned: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Scanned casts whose hash is not recorded, one (the smallest path) per hash."""
    h = F.lower(F.trim(F.col("file_hash")))
    casts = scanned.withColumn("_h", h)
    if ledger is not None:
        known = ledger.select(F.lower(F.trim(F.col("file_hash"))).alias("_h")).filter("_h IS NOT NULL")
        casts = casts.join(known.distinct(), "_h", "left_anti")
    first = casts.groupBy("_h").agg(F.min("path").alias("path"))
    return casts.join(first, ["_h", "path"], "left_semi").drop("_h")


def cast_rows(casts: DataFrame, cruises: DataFrame) -> dict[str, DataFrame]:
    """Ledger, cruise, station and sample rows of new casts (nothing written)."""
    new_cruises, keyed = get_or_create_keys(
        cruises, casts.withColumn("name", F.col("cruise")), ["name"], "id")
    keyed = keyed.withColumnRenamed("id", "cruise_id")
    file_id = hash_key("cast_file", F.lower(F.trim(F.col("file_hash"))))
    station_id = hash_key("cast_station", F.lower(F.trim(F.col("file_hash"))))
    stations = keyed.select(
        station_id.alias("id"), file_id.alias("file_id"), "cruise_id", "datetime", "latitude", "longitude",
        F.lit(None).cast("smallint").alias("position_qc"), F.lit(None).cast("string").alias("cast_number"),
        F.col("station").alias("station_number"), *SAMPLE_SERIES)
    n = F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in SAMPLE_SERIES])
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    samples = (stations.select(F.col("id").alias("station_id"), *SAMPLE_SERIES, F.explode(idx).alias("i"))
               .select(hash_key("cast_sample", F.col("station_id"), F.col("i")).alias("id"), "station_id",
                       F.col("i").alias("scan"),
                       *[F.get(F.col(c), F.col("i")).alias(c) for c in SAMPLE_SERIES],
                       *[F.lit(None).cast("float").alias(c) for c in ("depth", "conductivity", "potemperature")]))
    ledger = casts.select(file_id.alias("id"), "file_hash", "filename", "path",
                          F.current_timestamp().alias("db_insertion"))
    return {"cruises": new_cruises, "stations": stations.drop(*SAMPLE_SERIES), "samples": samples,
            "ledger": ledger}


def load_casts(spark: SparkSession, cast_path: str, cruises: DataFrame, ledger: DataFrame | None = None,
               defaults: dict | None = None, glob: str = "*.cnv") -> DataFrame:
    """Load the new cast files under ``cast_path``; return the loaded stations with sample counts."""
    root = run_folder(spark, "load_casts")
    scanned = publish(cnv.parse_cnv(cnv.read_cnv_files(spark, cast_path, glob), defaults), f"{root}/scanned")  # read once for all tables
    rows = cast_rows(new_casts(scanned, ledger), cruises)
    samples = publish(rows["samples"], f"{root}/cast_samples")
    stations = publish(rows["stations"], f"{root}/cast_stations")
    publish(rows["cruises"], f"{root}/cruises")
    publish(rows["ledger"], f"{root}/cast_files")
    counts = samples.groupBy(F.col("station_id").alias("id")).agg(F.count(F.lit(1)).alias("n_samples"))
    return stations.join(counts, "id", "left").withColumn("n_samples", F.coalesce("n_samples", F.lit(0)))
