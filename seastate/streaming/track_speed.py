"""Ship speeds computed incrementally as fixes arrive.

Fixes arrive in id order.  Per ship the state is the latest fix by
(datetime, id) among arrived fixes that have a time.  An arriving fix later
than the state gets its speed from the state fix (same distance, rounding and
NULL rules as ``track_speed``) and becomes the state; a fix without a time, or
not later than the state (a late fix), gets NULL and leaves the state alone.

Inside a micro-batch the state each fix sees is a running maximum in id order.
It is computed in two levels so a ship with a third of all fixes is never one
task: per (ship, id bucket) maxima (a partial aggregate; a bucket holds at most
``ID_BUCKET`` fixes because ids are unique), a prefix maximum over the small
bucket table, and a window inside each bucket.  Between batches the state is a
one-row-per-ship table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.geo import haversine_m
from seastate.operators.tracks import ID_BUCKET, speed_between
from seastate.session import run_folder
from seastate.streaming.common import read_batches, run_stream, table_stream, write_batch

_STATE = ["datetime", "id", "latitude", "longitude"]


def _fix_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in _STATE])


def latest_before(fixes: DataFrame, prior: DataFrame | None = None, id_bucket: int = ID_BUCKET) -> DataFrame:
    """Adds ``state``: the latest timed fix (by datetime, id) of the ship among those with a smaller id.

    ``prior`` holds (ship, state) from earlier arrivals, folded in as the start value.
    """
    timed = F.when(F.col("datetime").isNotNull(), _fix_struct())
    b = fixes.withColumn("_b", F.floor(F.col("id") / F.lit(id_bucket)).cast("bigint"))
    per_bucket = b.groupBy("ship", "_b").agg(F.max(timed).alias("_m"))
    carry = per_bucket.select("ship", "_b", F.max("_m").over(
        Window.partitionBy("ship").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    inner = Window.partitionBy("ship", "_b").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(carry, ["ship", "_b"], "left").withColumn("_in", F.max(timed).over(inner))
    parts = [F.col("_in"), F.col("_carry")]
    if prior is not None:
        out = out.join(prior.select("ship", F.col("state").alias("_prior")), "ship", "left")
        parts.append(F.col("_prior"))
    return out.withColumn("state", F.greatest(*parts)).drop("_b", "_in", "_carry", "_prior")


def arrival_speeds(fixes: DataFrame, prior: DataFrame | None = None, keep_all: bool = False,
                   **kw) -> DataFrame:
    """Speed of each arriving fix from the state it finds (see module doc).

    Returns (id, ship, datetime, speed), or with ``keep_all`` every column of
    ``fixes`` with ``speed`` replaced.
    """
    columns = [c for c in fixes.columns if c != "speed"] if keep_all else None
    base = fixes if keep_all else fixes.select("id", "ship", *[c for c in _STATE if c != "id"])
    df = latest_before(base, prior, **kw)
    s = F.col("state")
    later = F.col("datetime").isNotNull() & ((F.col("datetime") > s["datetime"])
                                            | ((F.col("datetime") == s["datetime"]) & (F.col("id") > s["id"])))
    dist = haversine_m(s["latitude"], s["longitude"], "latitude", "longitude")
    secs = (F.unix_micros("datetime") - F.unix_micros(s["datetime"])) / F.lit(1e6)
    speed = F.when(later, speed_between(dist, secs))
    if keep_all:
        return df.withColumn("speed", speed).select(*columns, "speed").select(*fixes.columns)
    return df.select("id", "ship", "datetime", speed.alias("speed"))


def batch_state(fixes: DataFrame, prior: DataFrame | None) -> DataFrame:
    """State per ship after ``fixes`` arrived on top of ``prior``."""
    timed = F.when(F.col("datetime").isNotNull(), _fix_struct())
    latest = fixes.groupBy("ship").agg(F.max(timed).alias("state")).filter(F.col("state").isNotNull())
    if prior is None:
        return latest
    return latest.unionByName(prior.select("ship", "state")).groupBy("ship").agg(F.max("state").alias("state"))


def _prior_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """State before ``batch_id``.

    Every batch writes the complete state (one row per ship), so the previous
    batch's part is enough; only if it is missing are all earlier parts merged.
    """
    states = read_batches(spark, root, "state", before=batch_id)
    if states is None:
        return None
    last = states.filter(F.col("batch_id") == batch_id - 1)
    if batch_id > 0 and not last.isEmpty():
        return last.select("ship", "state")
    return states.groupBy("ship").agg(F.max("state").alias("state"))


def stream_track_speed(spark: SparkSession, folder: str, root: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Run the incremental speed job over the folder's track table.

    Each batch writes its fixes, with the speed column replaced, to
    ``<root>/ship_tracks`` and the ships' latest fixes to ``<root>/state``.
    Returns (id, ship, datetime, speed) of every fix written.
    """
    root = root or run_folder(spark, "stream_track_speed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = _prior_state(spark, root, batch_id)
        write_batch(arrival_speeds(batch, prior, keep_all=True), root, "ship_tracks", batch_id)
        write_batch(batch_state(batch, prior), root, "state", batch_id)
        batch.unpersist()

    run_stream(table_stream(spark, folder, "ship_tracks", max_files), handle, f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/ship_tracks").select("id", "ship", "datetime", "speed")


# DuckDB statement of the arrival rule: the state is a running maximum in id order.
STREAM_TRACK_SPEED_SQL = """
WITH s AS (
  SELECT id, ship, datetime, latitude, longitude,
         max(CASE WHEN datetime IS NOT NULL THEN {'t': datetime, 'i': id, 'la': latitude, 'lo': longitude} END)
           OVER (PARTITION BY ship ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM ship_tracks),
d AS (
  SELECT id, ship, datetime,
         datetime IS NOT NULL AND st IS NOT NULL AND (datetime > st.t OR (datetime = st.t AND id > st.i)) AS later,
         2 * 6371008.8 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS dist,
         epoch(datetime) - epoch(st.t) AS secs
  FROM (SELECT *, pow(sin((radians(latitude) - radians(st.la)) / 2), 2)
                  + cos(radians(st.la)) * cos(radians(latitude))
                  * pow(sin((radians(longitude) - radians(st.lo)) / 2), 2) AS a FROM s))
SELECT id, ship, datetime,
       CASE WHEN later THEN CAST(round(CAST(round(CASE WHEN dist IS NULL OR secs IS NULL THEN NULL WHEN dist = 0 THEN 0.0
                                        WHEN secs <> 0 THEN dist / secs END, 3) AS DECIMAL(38, 3)), 2) AS DOUBLE) END AS speed
FROM d
"""
