"""CTD casts: cruises, stations, samples and their quality flags; the ship registry.

Sample flags are stored long, one row per (sample, measure).  ``pivot_flags``
turns them into the wide temperature/salinity columns the cast views read, with
one grouping on the sample id (map-side partial aggregation, one shuffle).
Cruises and ships are small dimensions; stations are one row per cast; samples
and flags are the fact tables.  One station may hold most samples (a mooring that
records for years), so the samples of a station are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.joins import spread_join

FLAG_NAMES = ["global_range", "not_spike", "not_gradient", "not_digitroll", "climatology"]
MEASURES = {"t": "T", "s": "S"}
WIDE_FLAGS = [f"{f}_{m}" for f in FLAG_NAMES for m in MEASURES]
VIEW_FLAGS = ["global_range_t", "global_range_s", "not_spike_t", "not_spike_s",
              "not_gradient_t", "not_gradient_s"]
SAMPLE_MEASURES = ["time_s", "depth", "pressure", "temperature", "conductivity", "salinity",
                   "potemperature"]
STATION_FLAGS = ["possible_datetime", "possible_location"]
STATION_COLUMNS = ["id", "datetime", "latitude", "longitude", "position_qc", "cast_number",
                   "station_number", "woce_version", "woce_id", "woce_ctd_flag_desc"]


def pivot_flags(flags: DataFrame) -> DataFrame:
    """One wide row per sample with a T or S flag row.

    Per flag and measure: TRUE if every non-NULL value is TRUE, FALSE if any is
    FALSE, NULL if there is none.  Measure names are trimmed and upper-cased.
    """
    m = F.upper(F.trim(F.col("measure")))
    aggs = [F.bool_and(F.when(m == code, F.col(flag))).alias(f"{flag}_{suffix}")
            for flag in FLAG_NAMES for suffix, code in MEASURES.items()]
    return (flags.filter(m.isin(*MEASURES.values()))
            .groupBy("id").agg(*aggs)
            .select("id", *WIDE_FLAGS))


def cruise_stations(cruises: DataFrame, stations: DataFrame) -> DataFrame:
    """Each station with its cruise; stations without a known cruise are left out."""
    c = cruises.select(F.col("id").alias("cruise_id"), "ship_id", F.col("name").alias("cruise_name"))
    return (stations.select("cruise_id", *STATION_COLUMNS).join(c, "cruise_id", "inner")
            .select("cruise_id", "ship_id", "cruise_name", *STATION_COLUMNS))


def cast_data_with_flags(samples: DataFrame, flags: DataFrame, stations: DataFrame) -> DataFrame:
    """Every sample with its T/S flags and its station's time and place flags (NULL if missing)."""
    wide = pivot_flags(flags).select("id", *VIEW_FLAGS)
    st = stations.select(F.col("id").alias("station_id"), *STATION_FLAGS)
    flagged = samples.select("id", "station_id", *SAMPLE_MEASURES).join(wide, "id", "left")
    return (spread_join(flagged, st, "station_id", "id", "left")
            .select("id", "station_id", *SAMPLE_MEASURES, *VIEW_FLAGS, *STATION_FLAGS))


def cruise_data_with_flags(cruises: DataFrame, stations: DataFrame, samples: DataFrame,
                           flags: DataFrame) -> DataFrame:
    """Every sample of a known station and cruise, with cruise, station and flags."""
    c = cruises.select(F.col("id").alias("cruise_id"), F.col("name").alias("cruise_name"))
    st = (stations.select(F.col("id").alias("station_id"), "cruise_id", "latitude", "longitude",
                          "station_number", F.col("datetime").alias("t"), *STATION_FLAGS)
          .join(c, "cruise_id", "inner"))
    wide = pivot_flags(flags).select("id", *VIEW_FLAGS)
    return (spread_join(samples.select("id", "station_id", *SAMPLE_MEASURES), st, "station_id", "id")
            .join(wide, "id", "left")
            .select("cruise_id", "cruise_name", "station_id", "latitude", "longitude", "station_number",
                    "t", "id", *SAMPLE_MEASURES, *VIEW_FLAGS, *STATION_FLAGS))


def good_cast_data(cruises: DataFrame, stations: DataFrame, samples: DataFrame,
                   flags: DataFrame) -> DataFrame:
    """Samples whose eight checks are all TRUE (NULL fails), with epoch time; flags dropped."""
    rows = cruise_data_with_flags(cruises, stations, samples, flags)
    ok = F.lit(True)
    for c in VIEW_FLAGS + STATION_FLAGS:
        ok = ok & F.col(c).eqNullSafe(True)
    return (rows.filter(ok)
            .select("cruise_id", "cruise_name", "station_id", "station_number",
                    (F.unix_micros("t") / F.lit(1e6)).alias("t"), "longitude", "latitude", "id",
                    *SAMPLE_MEASURES))


def ship_callsigns(ships: DataFrame, callsigns: DataFrame) -> DataFrame:
    """Each ship with each of its call signs; validity dates returned, not tested."""
    return (ships.join(callsigns, ships["imono"] == callsigns["ship_id"], "inner")
            .select("imono", "name", "table_ref", "callsign", "startdate", "enddate"))


# DuckDB statements of the same views.
PIVOT_FLAGS_SQL = "SELECT id, " + ", ".join(
    f"bool_and(CASE WHEN upper(trim(measure)) = '{code}' THEN {flag} END) AS {flag}_{suffix}"
    for flag in FLAG_NAMES for suffix, code in MEASURES.items()) + """
FROM cast_sample_flags WHERE upper(trim(measure)) IN ('T', 'S') GROUP BY id
"""

CRUISE_STATIONS_SQL = """
SELECT c.id AS cruise_id, c.ship_id, c.name AS cruise_name, s.id, s.datetime, s.latitude, s.longitude,
       s.position_qc, s.cast_number, s.station_number, s.woce_version, s.woce_id, s.woce_ctd_flag_desc
FROM cruises c JOIN cast_stations s ON c.id = s.cruise_id
"""

CAST_DATA_WITH_FLAGS_SQL = f"""
WITH f AS ({PIVOT_FLAGS_SQL})
SELECT d.id, d.station_id, d.time_s, d.depth, d.pressure, d.temperature, d.conductivity, d.salinity,
       d.potemperature, f.global_range_t, f.global_range_s, f.not_spike_t, f.not_spike_s,
       f.not_gradient_t, f.not_gradient_s, s.possible_datetime, s.possible_location
FROM cast_samples d LEFT JOIN f ON f.id = d.id LEFT JOIN cast_stations s ON s.id = d.station_id
"""

CRUISE_DATA_WITH_FLAGS_SQL = f"""
WITH f AS ({PIVOT_FLAGS_SQL})
SELECT c.id AS cruise_id, c.name AS cruise_name, s.id AS station_id, s.latitude, s.longitude,
       s.station_number, s.datetime AS t, d.id, d.time_s, d.depth, d.pressure, d.temperature,
       d.conductivity, d.salinity, d.potemperature, f.global_range_t, f.global_range_s, f.not_spike_t,
       f.not_spike_s, f.not_gradient_t, f.not_gradient_s, s.possible_datetime, s.possible_location
FROM cruises c JOIN cast_stations s ON c.id = s.cruise_id JOIN cast_samples d ON d.station_id = s.id
LEFT JOIN f ON f.id = d.id
"""

GOOD_CAST_DATA_SQL = f"""
SELECT cruise_id, cruise_name, station_id, station_number, epoch(t) AS t, longitude, latitude, id,
       time_s, depth, pressure, temperature, conductivity, salinity, potemperature
FROM ({CRUISE_DATA_WITH_FLAGS_SQL})
WHERE global_range_t IS TRUE AND global_range_s IS TRUE AND not_spike_t IS TRUE AND not_spike_s IS TRUE
  AND not_gradient_t IS TRUE AND not_gradient_s IS TRUE AND possible_datetime IS TRUE
  AND possible_location IS TRUE
"""

SHIP_CALLSIGNS_SQL = """
SELECT s.imono, s.name, s.table_ref, c.callsign, c.startdate, c.enddate
FROM ships s JOIN callsigns c ON s.imono = c.ship_id
"""
