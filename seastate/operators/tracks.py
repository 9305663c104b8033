"""Ship track operators: previous-fix distance and speed, timestamp backfill, resumable slices.

A track is ordered per ship by (datetime, id) with NULL datetimes last (those in
id order).  A window over the whole ship would put one ship - which may hold a
third of all fixes - into a single task, so the ordered scan is done in two
levels:

1. fixes are cut into (ship, bucket) groups that follow the track order: one
   bucket per ``bucket_seconds`` of time, and for fixes without a time, one per
   ``id_bucket`` ids.  A bucket's size is bounded by the fix rate (or, for the
   NULL-time tail, by unique ids), not by the ship;
2. the last fix of every bucket is found by a partial aggregate, and a small
   per-bucket table gives each bucket the last fix of the bucket before it;
3. inside each bucket a window ``lag`` gives the previous fix, and the first fix
   of a bucket takes the carried one.

The carry table has one row per non-empty (ship, bucket), so its window per ship
is over buckets, not fixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.geo import haversine_m

# Width of the time buckets of the two-level scan, seconds.
BUCKET_SECONDS = 86400
# Width of the id buckets that split fixes without a time.
ID_BUCKET = 1 << 16
# Fixes per resumable slice of the speed computation.
SLICE_SIZE = 10000
# A pause of this many seconds between two fixes ends a leg.
LEG_PAUSE = 1800
# Timestamp layout of the logged date and time strings.
LOGGED_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FIX = ["datetime", "id", "latitude", "longitude"]
BUCKET_KEYS = ["ship", "_tail", "_bucket"]


def _bucketed(tracks: DataFrame, bucket_seconds: int, id_bucket: int) -> DataFrame:
    no_time = F.col("datetime").isNull()
    return (tracks
            .withColumn("_tail", no_time.cast("int"))
            .withColumn("_bucket", F.when(no_time, F.floor(F.col("id") / F.lit(id_bucket)))
                        .otherwise(F.floor(F.unix_seconds("datetime") / F.lit(bucket_seconds)))
                        .cast("bigint")))


def with_previous_fix(tracks: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                      id_bucket: int = ID_BUCKET, keep_buckets: bool = False) -> DataFrame:
    """Adds struct ``prev`` (datetime, id, latitude, longitude) of the ship's previous fix.

    ``prev`` is NULL for the ship's first fix.  ``keep_buckets`` leaves the columns ``BUCKET_KEYS``
    in place, by which the result is partitioned.
    """
    keys = BUCKET_KEYS
    b = _bucketed(tracks, bucket_seconds, id_bucket)
    fix = F.struct(*[F.col(c) for c in _FIX])
    last = b.groupBy(*keys).agg(F.max(fix).alias("_last"))
    carry = last.select(*keys, F.lag("_last").over(
        Window.partitionBy("ship").orderBy("_tail", "_bucket")).alias("_carry"))
    inner = Window.partitionBy(*keys).orderBy("datetime", "id")
    return (b.join(carry, keys, "left")
            .withColumn("prev", F.coalesce(F.lag(fix).over(inner), F.col("_carry")))
            .drop("_carry", *([] if keep_buckets else ["_tail", "_bucket"])))


def step_distance(df: DataFrame) -> Column:
    """Metres from ``prev`` to the fix; NULL when either position has a NULL part."""
    return haversine_m(F.col("prev.latitude"), F.col("prev.longitude"), "latitude", "longitude")


def great_circle_distance(tracks: DataFrame, **kw) -> DataFrame:
    """Per fix, the distance in metres from the ship's previous fix in track order."""
    df = with_previous_fix(tracks.select("id", "ship", *[c for c in _FIX if c != "id"]), **kw)
    return df.select("id", "ship", step_distance(df).alias("distance_m"))


def speed_between(distance: Column, seconds: Column) -> Column:
    """m/s rounded half away from zero to 3, then 2 decimals.

    Zero distance is 0 even in zero seconds; a move in zero seconds is NULL; a
    NULL part gives NULL.
    """
    raw = (F.when(distance.isNull() | seconds.isNull(), F.lit(None))
           .when(distance == 0, F.lit(0.0)).when(seconds != 0, distance / seconds))
    return F.round(F.round(raw, 3), 2)


def track_speed(tracks: DataFrame, **kw) -> DataFrame:
    """Per fix, speed from the previous fix of its ship; the stored speed is ignored."""
    return with_speed(tracks.select("id", "ship", "datetime", "latitude", "longitude"), **kw).select(
        "id", "ship", "datetime", "speed")


def with_speed(tracks: DataFrame, **kw) -> DataFrame:
    """The track table with ``speed`` derived anew; all its columns go through the one ordered scan."""
    df = with_previous_fix(tracks, **kw)
    seconds = (F.unix_micros("datetime") - F.unix_micros(F.col("prev.datetime"))) / F.lit(1e6)
    return df.withColumn("speed", speed_between(step_distance(df), seconds)).drop("prev")


def backfill_datetime(tracks: DataFrame, date_col: str = "date", time_col: str = "time",
                      datetime_col: str = "datetime") -> DataFrame:
    """Fill a missing timestamp from the trimmed logged date and time; bad text stays NULL."""
    logged = F.try_to_timestamp(F.concat(F.trim(F.col(date_col)), F.lit(" "), F.trim(F.col(time_col))),
                                F.lit(LOGGED_FORMAT))
    return tracks.withColumn(datetime_col, F.coalesce(F.col(datetime_col), logged))


def speed_resume_point(tracks: DataFrame) -> DataFrame:
    """Per ship, the later of the last fix that has a speed and the ship's first fix."""
    timed = tracks.filter(F.col("datetime").isNotNull())
    return (timed.groupBy("ship")
            .agg(F.greatest(F.max(F.when(F.col("speed").isNotNull(), F.col("datetime"))),
                            F.min("datetime")).alias("resume_at")))


def slice_limits(tracks: DataFrame, n: int = SLICE_SIZE, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``ship, resume_at, until`` (a time in seconds): a stretch of each ship's track that holds its next ``n`` fixes.

    One count per ship and day is enough: days are taken from the resume point on until those after
    the first hold ``n`` fixes.
    """
    day = F.floor(F.unix_seconds("datetime") / F.lit(bucket_seconds)).cast("bigint")
    days = tracks.filter("datetime IS NOT NULL").groupBy("ship", day.alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"), F.min("datetime").alias("first"),
        F.max(F.when(F.col("speed").isNotNull(), F.col("datetime"))).alias("done"))
    ship = Window.partitionBy("ship")
    days = days.withColumn("resume_at", F.greatest(F.max("done").over(ship), F.min("first").over(ship)))
    later = F.col("day") - F.floor(F.unix_seconds("resume_at") / F.lit(bucket_seconds))
    earlier = ship.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(later > 0, F.col("fixes")).otherwise(0)).over(earlier), F.lit(0))
    return (days.withColumn("needed", (later >= 0) & (before < n)).filter("needed").groupBy("ship", "resume_at")
            .agg(((F.max("day") + 1) * bucket_seconds).alias("until")))


def track_slice(tracks: DataFrame, n: int = SLICE_SIZE, bucket_seconds: int = BUCKET_SECONDS,
                limits: DataFrame | None = None) -> DataFrame:
    """Per ship, the first ``n`` fixes at or after its resume point, in (datetime, id) order.

    Only the stretch that :func:`slice_limits` gives is ranked, at most ``n`` fixes and two days per ship.
    With stored ``limits``, a row per ship, Spark sees their size and filters the fixes without a shuffle.
    """
    limits = limits if limits is not None else slice_limits(tracks, n, bucket_seconds)
    w = Window.partitionBy("ship").orderBy("datetime", "id")
    return (tracks.select("id", "ship", "datetime", "latitude", "longitude").join(limits, "ship")
            .filter((F.col("datetime") >= F.col("resume_at")) & (F.unix_seconds("datetime") < F.col("until")))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("id", "ship", "rank", "datetime", "latitude", "longitude"))


def track_legs(tracks: DataFrame, pause: int = LEG_PAUSE) -> DataFrame:
    """One row per continuous leg: time, end points, metres sailed and mean surface values.

    A leg begins at a ship's first fix and at every fix ``pause`` seconds or more after the one
    before.  Missing times are filled from the logged strings; fixes without time or position
    are left out.  Each day of a ship is reduced to pieces of legs first; only these few rows are
    then put in order per ship and joined to whole legs.
    """
    fixes = (backfill_datetime(tracks).filter("datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
             .select("ship", *_FIX, "temperature", "salinity"))
    steps = with_previous_fix(fixes, keep_buckets=True)
    waited = F.unix_micros("datetime") - F.unix_micros(F.col("prev.datetime"))
    begins = F.coalesce(waited >= pause * 1_000_000, F.lit(True))
    so_far = (Window.partitionBy(*BUCKET_KEYS).orderBy("datetime", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = (steps.withColumn("step", F.when(begins, 0.0).otherwise(step_distance(steps)))
             .withColumn("started", F.last(F.when(begins, F.col("datetime")), ignorenulls=True).over(so_far)))
    fix = F.struct(*_FIX)
    measures = ("temperature", "salinity")
    pieces = steps.groupBy(*BUCKET_KEYS, "started").agg(
        F.min(fix).alias("first"), F.max(fix).alias("last"), F.count(F.lit(1)).alias("n"), F.sum("step").alias("metres"),
        *[f(m).alias(f"{name}_{m}") for m in measures for name, f in (("sum", F.sum), ("count", F.count))])
    earlier = Window.partitionBy("ship").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    legs = (pieces.withColumn("started", F.last("started", ignorenulls=True).over(earlier)).groupBy("ship", "started")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_fixes"),
                 F.sum("metres").alias("distance"),
                 *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(m) for m in measures]))
    return legs.select(
        "ship", "started", F.col("last.datetime").alias("ended"), "n_fixes",
        F.col("first.latitude").alias("start_latitude"), F.col("first.longitude").alias("start_longitude"),
        F.col("last.latitude").alias("end_latitude"), F.col("last.longitude").alias("end_longitude"),
        "distance", *measures)


_HAV_A = """(pow(sin((radians(latitude) - radians(plat)) / 2), 2)
    + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2))"""
_HAV_SQL = f"2 * 6371008.8 * asin(sqrt(CASE WHEN {_HAV_A} > 1 THEN 1.0 ELSE {_HAV_A} END))"

_PREV_SQL = """
WITH o AS (
  SELECT id, ship, datetime, latitude, longitude,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(datetime) OVER w AS ptime,
         row_number() OVER w AS rn
  FROM ship_tracks
  WINDOW w AS (PARTITION BY ship ORDER BY datetime NULLS LAST, id))
"""

# DuckDB statements of the track rules (whole-ship windows; fine for a check).
GREAT_CIRCLE_DISTANCE_SQL = _PREV_SQL + f"SELECT id, ship, {_HAV_SQL} AS distance_m FROM o"

TRACK_SPEED_SQL = _PREV_SQL + f"""
, d AS (SELECT id, ship, datetime, {_HAV_SQL} AS dist,
               epoch(datetime) - epoch(ptime) AS secs FROM o)
SELECT id, ship, datetime,
       CAST(round(CAST(round(CASE WHEN dist IS NULL OR secs IS NULL THEN NULL WHEN dist = 0 THEN 0.0 WHEN secs <> 0 THEN dist / secs END, 3)
                       AS DECIMAL(38, 3)), 2) AS DOUBLE) AS speed
FROM d
"""

BACKFILL_DATETIME_SQL = """
SELECT id, ship, coalesce(datetime,
  CAST(try_strptime(trim(date) || ' ' || trim(time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)) AS datetime
FROM ship_tracks
"""

SPEED_RESUME_POINT_SQL = """
SELECT ship, greatest(coalesce(max(CASE WHEN speed IS NOT NULL THEN datetime END), min(datetime)),
                      min(datetime)) AS resume_at
FROM ship_tracks WHERE datetime IS NOT NULL GROUP BY ship
"""

TRACK_SLICE_SQL = f"""
WITH r AS ({SPEED_RESUME_POINT_SQL}),
s AS (
  SELECT t.id, t.ship, CAST(row_number() OVER (PARTITION BY t.ship ORDER BY t.datetime, t.id) AS INTEGER)
           AS rank, t.datetime, t.latitude, t.longitude
  FROM ship_tracks t JOIN r ON r.ship = t.ship WHERE t.datetime >= r.resume_at)
SELECT * FROM s WHERE rank <= {SLICE_SIZE}
"""

TRACK_LEGS_SQL = f"""
WITH b AS ({BACKFILL_DATETIME_SQL}),
f AS (SELECT t.id, t.ship, b.datetime, latitude, longitude, temperature, salinity FROM ship_tracks t JOIN b ON b.id = t.id
      WHERE b.datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
o AS (SELECT *, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
             coalesce(epoch(datetime) - epoch(lag(datetime) OVER w) >= {LEG_PAUSE}, true) AS begins
      FROM f WINDOW w AS (PARTITION BY ship ORDER BY datetime, id)),
g AS (SELECT *, CASE WHEN begins THEN 0 ELSE {_HAV_SQL} END AS step,
             sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ship ORDER BY datetime, id ROWS UNBOUNDED PRECEDING) AS leg,
             row_number() OVER (PARTITION BY ship ORDER BY datetime, id) AS rn
      FROM o)
SELECT ship, min(datetime) AS started, max(datetime) AS ended, count(*) AS n_fixes,
       arg_min(latitude, rn) AS start_latitude, arg_min(longitude, rn) AS start_longitude,
       arg_max(latitude, rn) AS end_latitude, arg_max(longitude, rn) AS end_longitude,
       sum(step) AS distance, avg(temperature) AS temperature, avg(salinity) AS salinity
FROM g GROUP BY ship, leg
"""
