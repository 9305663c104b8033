"""Days without weather records inside each station's operating period, to plan refetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def operating_periods(stations: DataFrame, days: DataFrame) -> DataFrame:
    """``station, begins, ends`` (both included) of stations with a known, non-empty period.

    The period begins on ``start``, else with the first record.  It ends the day before the
    last fetch, since the next fetch begins on that day; for a closed or never fetched station
    it ends with the last record.
    """
    seen = days.groupBy("station").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    closed = F.coalesce(~F.col("operating"), F.lit(False)) | F.col("updated").isNull()
    return (stations.withColumnRenamed("code", "station").join(seen, "station", "left")
            .select("station", F.coalesce("start", "first_day").alias("begins"),
                    F.when(closed, F.col("last_day")).otherwise(F.date_sub("updated", 1)).alias("ends"))
            .filter(F.col("begins") <= F.col("ends")))


def station_gaps(stations: DataFrame, records: DataFrame) -> DataFrame:
    """One row per longest run of days without a record: ``station, from_date, to_date, n_days``.

    Records shrink to one row per station and day before anything is ordered, so a window holds
    at most the days of one station.
    """
    days = (records.filter(F.col("datetime").isNotNull())
            .select("station", F.to_date("datetime").alias("day")).distinct())
    periods = operating_periods(stations, days)
    covered = (days.join(periods, "station")
               .filter(F.col("day").between(F.col("begins"), F.col("ends"))).select("station", "begins", "day"))
    after_end = periods.select("station", "begins", F.date_add("ends", 1).alias("day"))
    before = F.coalesce(F.lag("day").over(Window.partitionBy("station").orderBy("day")), F.date_sub("begins", 1))
    return (covered.unionByName(after_end).withColumn("before", before)
            .withColumn("n_days", F.date_diff("day", "before") - 1).filter(F.col("n_days") > 0)
            .select("station", F.date_add("before", 1).alias("from_date"), F.date_sub("day", 1).alias("to_date"), "n_days"))


STATION_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, CAST(datetime AS DATE) AS day FROM weather_records WHERE datetime IS NOT NULL),
p AS (SELECT code, coalesce(start, min(day)) AS b,
             CASE WHEN operating = false OR updated IS NULL THEN max(day) ELSE updated - 1 END AS e
      FROM weather_stations LEFT JOIN d ON station = code GROUP BY code, start, operating, updated),
a AS (SELECT code, CAST(unnest(generate_series(b, e, INTERVAL 1 DAY)) AS DATE) AS day FROM p WHERE b <= e),
g AS (SELECT code, day, day - CAST(row_number() OVER (PARTITION BY code ORDER BY day) AS INTEGER) AS run
      FROM a WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.station = a.code AND d.day = a.day))
SELECT code AS station, min(day) AS from_date, max(day) AS to_date, CAST(count(*) AS INTEGER) AS n_days
FROM g GROUP BY code, run
"""
