"""seastate: ocean and weather observation processing on Apache Spark.

Float profiles, ship thermosalinograph tracks, CTD casts and weather-station
reports are stored as Parquet tables.  The package cleans and selects them on
quality codes, removes superseded and repeated records, selects by time and
region, derives ship speed and matches floats to ship tracks in space and time,
as plain ``DataFrame -> DataFrame`` operators and as jobs that write tables.
"""

__version__ = "0.1.0"
