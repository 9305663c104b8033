"""Monthly summaries of weather station records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["precipitation_amount", "dry_bulb_temperature", "max_air_temperature", "min_air_temperature",
            "relative_humidity", "air_pressure", "wind_speed", "eastward_wind", "northward_wind", "insolation"]
SUMS = ["precipitation_amount", "insolation"]
DECIMALS = 6


def monthly_weather(records: DataFrame) -> DataFrame:
    """One row per station and UTC month.

    Rows of the same station and time are one observation with the mean of their values.  Rain and sunshine are
    summed, with the number of observations behind each; the extreme temperatures are the
    month's extremes; wind is averaged as a vector too, as mean directions have no meaning.
    """
    angle = F.radians("wind_from_direction")
    wind = {"eastward_wind": -F.col("wind_speed") * F.sin(angle), "northward_wind": -F.col("wind_speed") * F.cos(angle)}
    valid = lambda c: F.when(~F.isnan(c), F.col(c))
    observed = (records.withColumns(wind).groupBy("station", "datetime").agg(*[F.avg(valid(c)).alias(c) for c in MEASURES]))
    how = {c: F.sum for c in SUMS} | {"max_air_temperature": F.max, "min_air_temperature": F.min}
    months = observed.groupBy("station", F.trunc("datetime", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_observations"), *[how.get(c, F.avg)(c).alias(c) for c in MEASURES],
        *[F.count(c).alias(f"n_{c}") for c in SUMS])
    return months.select(
        "station", "month", "n_observations", "precipitation_amount", "n_precipitation_amount", *MEASURES[1:7],
        *[F.round(c, DECIMALS).alias(c) for c in wind], "insolation", "n_insolation")


_MEAN = ", ".join(f"avg(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" for c in MEASURES)
MONTHLY_WEATHER_SQL = f"""
WITH r AS (SELECT *, -wind_speed * sin(radians(wind_from_direction)) AS eastward_wind,
                  -wind_speed * cos(radians(wind_from_direction)) AS northward_wind FROM weather_records),
o AS (SELECT station, datetime, {_MEAN} FROM r GROUP BY station, datetime)
SELECT station, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS n_observations,
       sum(precipitation_amount) AS precipitation_amount, count(precipitation_amount) AS n_precipitation_amount,
       avg(dry_bulb_temperature) AS dry_bulb_temperature, max(max_air_temperature) AS max_air_temperature,
       min(min_air_temperature) AS min_air_temperature, avg(relative_humidity) AS relative_humidity,
       avg(air_pressure) AS air_pressure, avg(wind_speed) AS wind_speed, round(avg(eastward_wind), 6) AS eastward_wind,
       round(avg(northward_wind), 6) AS northward_wind, sum(insolation) AS insolation, count(insolation) AS n_insolation
FROM o GROUP BY station, month
"""
