"""Float profile and level selections: quality filters, isotherm depth, region, recency.

Profiles are the small side (about one row per hundred levels); levels are the
fact table.  Filters are written as plain predicates so they reach the Parquet
scan, and level-to-profile work aggregates on ``profile_id`` with a map-side
partial aggregate before the one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions.geo import TROPICAL_ATLANTIC, SphericalPolygon, point_wkt, wkt_x, wkt_y
from seastate.functions.quality import GOOD_POSITION_TIME, nan_to_null, qc_in
from seastate.functions.timecols import DEFAULT_AS_OF, MEASURE_FILL, month_before

MEASURE_COLUMNS = [f"{m}{s}" for m in ("pressure", "temperature", "salinity")
                   for s in ("", "_qc", "_adjusted", "_adjusted_qc", "_adjusted_error")]
HEADER_COLUMNS = ["platform", "date_creation", "date_update", "data_mode", "datetime",
                  "datetime_qc", "latitude", "longitude", "position_qc"]

# Isotherm span thresholds: a profile must reach below 19.5 C and above 20.5 C
# with more than 10 good levels before its 20 C depth is worth estimating.
ISOTHERM_COLD = 19.5
ISOTHERM_WARM = 20.5
ISOTHERM_MIN_LEVELS = 10
ISOTHERM_C = 20.0
# Near-surface limit for match-up levels, decibar.
SURFACE_PRESSURE = 10.0
# Width of the pressure bands that split a profile's ordered scan, decibar.
PRESSURE_BAND = 50.0
# Pressures beyond this magnitude share an end band (keeps band numbers finite).
PRESSURE_BAND_LIMIT = 1.0e12


def good_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles whose position and time codes are both acceptable (NULL fails)."""
    return profiles.filter(qc_in("position_qc", GOOD_POSITION_TIME)
                           & qc_in("datetime_qc", GOOD_POSITION_TIME))


def good_temperature_levels(levels: DataFrame) -> DataFrame:
    """Levels whose raw pressure and temperature codes are good or probably good."""
    return levels.filter(qc_in("pressure_qc") & qc_in("temperature_qc"))


def surface_levels(levels: DataFrame, max_pressure: float = SURFACE_PRESSURE) -> DataFrame:
    """Near-surface levels with good pressure, temperature and salinity codes."""
    return levels.filter((F.col("pressure") <= max_pressure) & ~F.isnan("pressure")
                         & qc_in("pressure_qc") & qc_in("temperature_qc") & qc_in("salinity_qc"))


def isotherm_level_stats(levels: DataFrame) -> DataFrame:
    """Per profile: good-level count and the coldest and warmest good temperature."""
    t = nan_to_null(F.col("temperature"))
    return (good_temperature_levels(levels)
            .groupBy("profile_id")
            .agg(F.count(F.lit(1)).alias("n_good"), F.min(t).alias("t_min"), F.max(t).alias("t_max")))


def isotherm_candidates(profiles: DataFrame, levels: DataFrame) -> DataFrame:
    """Good profiles whose good levels span the 20 C isotherm well enough to locate it."""
    spanning = (isotherm_level_stats(levels)
                .filter((F.col("n_good") > ISOTHERM_MIN_LEVELS)
                        & (F.col("t_min") < ISOTHERM_COLD) & (F.col("t_max") > ISOTHERM_WARM))
                .select(F.col("profile_id").alias("id")))
    return good_profiles(profiles).join(spanning, "id", "left_semi")


def isotherm_depth(profiles: DataFrame, levels: DataFrame, isotherm: float = ISOTHERM_C,
                   band: float = PRESSURE_BAND) -> DataFrame:
    """Depth (decibar) of the ``isotherm`` C crossing for each isotherm candidate.

    The crossing is the first pair of consecutive usable good levels, in
    pressure order, going from at least ``isotherm`` to below it; the depth is
    interpolated linearly between them.  NULL when the profile never crosses.
    """
    candidates = isotherm_candidates(profiles, levels)
    return isotherm_crossings(candidates, usable_levels(candidates, levels), isotherm, band)


def usable_levels(candidates: DataFrame, levels: DataFrame) -> DataFrame:
    """``profile_id, id, p, t``: pressure and temperature of the candidates' good levels that have both."""
    return (good_temperature_levels(levels)
            .join(candidates.select(F.col("id").alias("profile_id")), "profile_id", "left_semi")
            .select("profile_id", "id",
                    F.col("pressure").cast("double").alias("p"),
                    F.col("temperature").cast("double").alias("t"))
            .filter(F.col("p").isNotNull() & ~F.isnan("p") & F.col("t").isNotNull()
                    & ~F.isnan("t") & (F.col("t") < MEASURE_FILL)))


def isotherm_crossings(candidates: DataFrame, usable: DataFrame, isotherm: float = ISOTHERM_C,
                       band: float = PRESSURE_BAND) -> DataFrame:
    """The candidates with the depth of their first crossing; see :func:`isotherm_depth`."""
    nxt = _with_next_level(usable, band)
    pairs = (nxt.withColumn("p2", F.col("_next.p")).withColumn("t2", F.col("_next.t"))
             .filter((F.col("t") >= isotherm) & (F.col("t2") < isotherm))
             .withColumn("z20", F.col("p") + (F.col("t") - isotherm) * (F.col("p2") - F.col("p"))
                         / (F.col("t") - F.col("t2")))
             .groupBy("profile_id")
             .agg(F.min(F.struct("p", "id", "z20")).alias("first"))
             .select(F.col("profile_id").alias("id"), F.col("first.z20").alias("z20")))
    return (candidates.select("id", "platform", "cycle", "datetime", "latitude", "longitude")
            .join(pairs, "id", "left"))


def _with_next_level(levels: DataFrame, band: float = PRESSURE_BAND) -> DataFrame:
    """Adds struct ``_next`` (p, id, t): the next level of the profile in (p, id) order.

    A window per profile would hold a whole profile in one task; instead the
    window runs inside (profile, pressure band) groups, and the last level of a
    band takes the first level of the next non-empty band from a small
    per-band table.
    """
    p = F.col("p")
    edge = math.floor(PRESSURE_BAND_LIMIT / band) + 1
    bk = (F.when(F.abs(p) < PRESSURE_BAND_LIMIT, F.floor(p / F.lit(band)))
          .when(p > 0, F.lit(edge)).otherwise(F.lit(-edge - 1)).cast("bigint"))
    keys = ["profile_id", "_bk"]
    b = levels.withColumn("_bk", bk)
    row = F.struct("p", "id", "t")
    firsts = b.groupBy(*keys).agg(F.min(row).alias("_first"))
    carry = firsts.select(*keys, F.lead("_first").over(
        Window.partitionBy("profile_id").orderBy("_bk")).alias("_carry"))
    inner = Window.partitionBy(*keys).orderBy("p", "id")
    return (b.join(carry, keys, "left")
            .withColumn("_next", F.coalesce(F.lead(row).over(inner), F.col("_carry")))
            .drop("_bk", "_carry"))


def recent_profiles(profiles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiles after one calendar month before ``as_of``, with epoch time, ordered by id."""
    return (profiles.filter(F.col("datetime") > month_before(as_of))
            .select("id", F.unix_seconds("datetime").alias("t"), "datetime", "latitude", "longitude")
            .orderBy("id"))


def first_levels(levels: DataFrame) -> DataFrame:
    """Per profile, its level 0 (the smallest level id if stored more than once)."""
    return (levels.filter(F.col("level_no") == 0)
            .groupBy("profile_id")
            .agg(F.min(F.struct("id", *MEASURE_COLUMNS)).alias("lvl"))
            .select("profile_id", *[F.col(f"lvl.{c}").alias(c) for c in MEASURE_COLUMNS]))


def first_level(profiles: DataFrame, levels: DataFrame) -> DataFrame:
    """Each profile's header flattened with its first stored level; profiles without one are left out."""
    return (profiles.select("id", *HEADER_COLUMNS)
            .join(first_levels(levels).withColumnRenamed("profile_id", "id"), "id", "inner"))


def point_columns(profiles: DataFrame) -> DataFrame:
    """Position as ``POINT(lon lat)`` text and the coordinates read back from it."""
    return (profiles.select("id", point_wkt("longitude", "latitude").alias("wkt"))
            .select("id", "wkt", wkt_x("wkt").alias("x"), wkt_y("wkt").alias("y")))


def profiles_in_region(profiles: DataFrame, region: SphericalPolygon = TROPICAL_ATLANTIC) -> DataFrame:
    """Profiles covered by a convex great-circle polygon (boundary included)."""
    return (profiles.filter(region.bbox_filter("longitude", "latitude"))
            .filter(region.covers("longitude", "latitude"))
            .select("id", "platform", "datetime", "latitude", "longitude"))


def levels_in_region(profiles: DataFrame, levels: DataFrame,
                     region: SphericalPolygon = TROPICAL_ATLANTIC) -> DataFrame:
    """All levels of the profiles covered by ``region``, with the profile's time and place."""
    covered = profiles_in_region(profiles, region).withColumnRenamed("id", "profile_id")
    return (levels.select("id", "profile_id", "pressure", "temperature", "salinity")
            .join(covered, "profile_id", "inner")
            .select("id", "platform", "datetime", "latitude", "longitude",
                    "pressure", "temperature", "salinity"))


# DuckDB statements over the stored tables stating what the selections return.
GOOD_PROFILES_SQL = """
SELECT * FROM float_profiles
WHERE position_qc IN (1, 2, 5, 8) AND datetime_qc IN (1, 2, 5, 8)
"""

GOOD_TEMPERATURE_LEVELS_SQL = """
SELECT * FROM float_levels WHERE pressure_qc IN (1, 2) AND temperature_qc IN (1, 2)
"""

SURFACE_LEVELS_SQL = """
SELECT * FROM float_levels
WHERE pressure <= 10 AND NOT isnan(pressure)
  AND pressure_qc IN (1, 2) AND temperature_qc IN (1, 2) AND salinity_qc IN (1, 2)
"""

ISOTHERM_CANDIDATES_SQL = """
SELECT p.* FROM float_profiles p
WHERE p.position_qc IN (1, 2, 5, 8) AND p.datetime_qc IN (1, 2, 5, 8)
  AND p.id IN (
    SELECT profile_id FROM float_levels
    WHERE pressure_qc IN (1, 2) AND temperature_qc IN (1, 2)
    GROUP BY profile_id
    HAVING count(*) > 10
       AND min(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) < 19.5
       AND max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) > 20.5)
"""

ISOTHERM_DEPTH_SQL = """
WITH cand AS (""" + ISOTHERM_CANDIDATES_SQL + """),
lv AS (
  SELECT profile_id, id, CAST(pressure AS DOUBLE) AS p, CAST(temperature AS DOUBLE) AS t
  FROM float_levels
  WHERE pressure_qc IN (1, 2) AND temperature_qc IN (1, 2)
    AND pressure IS NOT NULL AND NOT isnan(pressure)
    AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature < 99999
    AND profile_id IN (SELECT id FROM cand)),
pr AS (
  SELECT profile_id, id, p, t,
         lead(p) OVER (PARTITION BY profile_id ORDER BY p, id) AS p2,
         lead(t) OVER (PARTITION BY profile_id ORDER BY p, id) AS t2
  FROM lv),
x AS (
  SELECT profile_id, arg_min(p + (t - 20) * (p2 - p) / (t - t2), (p, id)) AS z20
  FROM pr WHERE t >= 20 AND t2 < 20 GROUP BY profile_id)
SELECT c.id, c.platform, c.cycle, c.datetime, c.latitude, c.longitude, x.z20
FROM cand c LEFT JOIN x ON x.profile_id = c.id
"""

RECENT_PROFILES_SQL = """
SELECT id, CAST(epoch(datetime) AS BIGINT) AS t, datetime, latitude, longitude
FROM float_profiles
WHERE datetime > TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1 MONTH
ORDER BY id
"""

FIRST_LEVEL_SQL = """
WITH l0 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY id) AS rn
    FROM float_levels WHERE level_no = 0) WHERE rn = 1)
SELECT p.id, p.platform, p.date_creation, p.date_update, p.data_mode, p.datetime, p.datetime_qc,
       p.latitude, p.longitude, p.position_qc,
       l.pressure, l.pressure_qc, l.pressure_adjusted, l.pressure_adjusted_qc, l.pressure_adjusted_error,
       l.temperature, l.temperature_qc, l.temperature_adjusted, l.temperature_adjusted_qc,
       l.temperature_adjusted_error, l.salinity, l.salinity_qc, l.salinity_adjusted,
       l.salinity_adjusted_qc, l.salinity_adjusted_error
FROM float_profiles p JOIN l0 l ON l.profile_id = p.id
"""


def _region_predicate_sql(region: SphericalPolygon, lon: str, lat: str) -> str:
    x = f"cos(radians({lat})) * cos(radians({lon}))"
    y = f"cos(radians({lat})) * sin(radians({lon}))"
    z = f"sin(radians({lat}))"
    parts = [f"{lat} BETWEEN -90 AND 90", f"{lon} BETWEEN -180 AND 180"]
    parts += [f"({x}) * ({nx!r}) + ({y}) * ({ny!r}) + ({z}) * ({nz!r}) >= -1e-12"
              for nx, ny, nz in region.normals]
    return " AND ".join(parts)


PROFILES_IN_REGION_SQL = f"""
SELECT id, platform, datetime, latitude, longitude FROM float_profiles
WHERE {_region_predicate_sql(TROPICAL_ATLANTIC, 'longitude', 'latitude')}
"""

LEVELS_IN_REGION_SQL = f"""
SELECT l.id, p.platform, p.datetime, p.latitude, p.longitude, l.pressure, l.temperature, l.salinity
FROM ({PROFILES_IN_REGION_SQL}) p JOIN float_levels l ON l.profile_id = p.id
"""
