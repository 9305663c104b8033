"""Correcting ship sensors by the floats that the ship passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.matchup import MATCHUP_REPORT_BY_YEAR_SQL
from seastate.operators.profile_tests import valid
from seastate.operators.tracks import BACKFILL_DATETIME_SQL, backfill_datetime


def calibrate_tracks(tracks: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every fix with the ship's yearly offsets added to its temperature and salinity.

    ``offsets`` has one row per ``ship, year`` with ``dtemp`` and ``dsal`` (float minus ship).  Without an
    offset, or without a valid value, the stored value stays.
    """
    fixes = backfill_datetime(tracks).withColumn("year", F.year("datetime"))
    found = fixes.join(offsets.select("ship", "year", "dtemp", "dsal"), ["ship", "year"], "left")
    corrected = [F.coalesce(valid(measure) + F.col(offset), F.col(measure)).alias(measure)
                 for measure, offset in (("temperature", "dtemp"), ("salinity", "dsal"))]
    return found.select("id", "ship", "datetime", *corrected, "dtemp", "dsal")


CALIBRATE_TRACKS_SQL = f"""
WITH o AS ({MATCHUP_REPORT_BY_YEAR_SQL}), b AS ({BACKFILL_DATETIME_SQL})
SELECT t.id, t.ship, b.datetime,
       CASE WHEN isnan(temperature) OR temperature = 99999 OR o.dtemp IS NULL THEN temperature ELSE temperature + o.dtemp END AS temperature,
       CASE WHEN isnan(salinity) OR salinity = 99999 OR o.dsal IS NULL THEN salinity ELSE salinity + o.dsal END AS salinity,
       o.dtemp, o.dsal
FROM ship_tracks t JOIN b ON b.id = t.id LEFT JOIN o ON o.ship = t.ship AND o.year = year(b.datetime)
"""
