"""Monthly means of float temperature and salinity by 5-degree cell and 100-decibar layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions.quality import GOOD_POSITION_TIME, qc_in
from seastate.operators.profile_tests import valid
from seastate.operators.versions import CLEAN_PROFILES_SQL

CELL = 5
LAYER = 100
DEEPEST = 1e6


def monthly_climatology(profiles: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per month of the year, cell and layer with any good value.

    ``profiles`` should hold one version of each profile.  A profile counts once in a layer, with
    the mean of its good values there, however finely it was sampled.  Levels are reduced to
    those means before they meet their profiles.  A pressure beyond ``DEEPEST`` decibar, an infinite
    one included, belongs to no layer.
    """
    means = (levels.filter(qc_in("pressure_qc"))
             .select("profile_id", valid("pressure").alias("pressure"),
                     *[F.when(qc_in(f"{m}_qc"), valid(m)).alias(m) for m in ("temperature", "salinity")])
             .filter(F.col("pressure").between(-DEEPEST, DEEPEST) & (F.col("temperature").isNotNull() | F.col("salinity").isNotNull()))
             .groupBy("profile_id", (F.floor(F.col("pressure") / LAYER) * LAYER).cast("int").alias("layer"))
             .agg(F.avg("temperature").alias("t"), F.avg("salinity").alias("s")))
    edge = lambda c: (F.floor(F.col(c) / CELL) * CELL).cast("int")
    places = (profiles.filter(qc_in("position_qc", GOOD_POSITION_TIME) & qc_in("datetime_qc", GOOD_POSITION_TIME)
                              & F.col("datetime").isNotNull() & F.col("latitude").between(-90, 90)
                              & F.col("longitude").between(-180, 180))
              .select(F.col("id").alias("profile_id"), F.month("datetime").alias("month"),
                      F.least(edge("latitude"), F.lit(90 - CELL)).alias("latitude"),
                      F.when(F.col("longitude") == 180, -180).otherwise(edge("longitude")).alias("longitude")))
    measures = [f for m, c in (("temperature", "t"), ("salinity", "s")) for f in (
        F.count(c).alias(f"n_{m}"), F.avg(c).alias(m), F.stddev_pop(c).alias(f"{m}_pstd"))]
    return means.join(places, "profile_id").groupBy("month", "latitude", "longitude", "layer").agg(*measures)


MONTHLY_CLIMATOLOGY_SQL = f"""
WITH p AS (
  SELECT id, month(datetime) AS month, CAST(CASE WHEN latitude = 90 THEN 85 ELSE floor(latitude / 5) * 5 END AS INTEGER) AS latitude,
         CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude / 5) * 5 END AS INTEGER) AS longitude
  FROM ({CLEAN_PROFILES_SQL})
  WHERE position_qc IN (1, 2, 5, 8) AND datetime_qc IN (1, 2, 5, 8) AND datetime IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180),
l AS (
  SELECT profile_id, CAST(floor(CAST(pressure AS DOUBLE) / 100) * 100 AS INTEGER) AS layer,
         avg(CASE WHEN temperature_qc IN (1, 2) AND NOT isnan(temperature) AND temperature <> 99999 THEN CAST(temperature AS DOUBLE) END) AS t,
         avg(CASE WHEN salinity_qc IN (1, 2) AND NOT isnan(salinity) AND salinity <> 99999 THEN CAST(salinity AS DOUBLE) END) AS s
  FROM float_levels WHERE pressure_qc IN (1, 2) AND NOT isnan(pressure) AND pressure <> 99999 GROUP BY ALL)
SELECT month, latitude, longitude, layer, count(t) AS n_temperature, avg(t) AS temperature, stddev_pop(t) AS temperature_pstd,
       count(s) AS n_salinity, avg(s) AS salinity, stddev_pop(s) AS salinity_pstd
FROM l JOIN p ON p.id = l.profile_id WHERE t IS NOT NULL OR s IS NOT NULL GROUP BY month, latitude, longitude, layer
"""
