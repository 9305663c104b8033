"""CTD cast views and the ship registry as jobs over a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.operators import casts as ops
from seastate.sources.tables import Tables


def pivot_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pivot_flags(Tables(spark, folder).cast_sample_flags)


def cruise_stations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.cruise_stations(t.cruises, t.cast_stations)


def cast_data_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.cast_data_with_flags(t.cast_samples, t.cast_sample_flags, t.cast_stations)


def cruise_data_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.cruise_data_with_flags(t.cruises, t.cast_stations, t.cast_samples, t.cast_sample_flags)


def good_cast_data(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.good_cast_data(t.cruises, t.cast_stations, t.cast_samples, t.cast_sample_flags)


def ship_callsigns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.ship_callsigns(t.ships, t.callsigns)
