"""Float selections as runnable jobs: each takes a session and a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.functions.timecols import DEFAULT_AS_OF
from seastate.operators import climatology
from seastate.operators import floats as ops
from seastate.operators.versions import clean_profiles
from seastate.plans.io import publish_new
from seastate.sources.tables import Tables


def good_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.good_profiles(Tables(spark, folder).float_profiles)


def good_temperature_levels(spark: SparkSession, folder: str) -> DataFrame:
    return ops.good_temperature_levels(Tables(spark, folder).float_levels)


def surface_levels(spark: SparkSession, folder: str) -> DataFrame:
    return ops.surface_levels(Tables(spark, folder).float_levels)


def isotherm_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.isotherm_candidates(t.float_profiles, t.float_levels)


def isotherm_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of the 20 C isotherm.  The candidates and their usable levels are stored, as both are read more than once."""
    t = Tables(spark, folder)
    candidates = publish_new(spark, "isotherm_candidates", ops.isotherm_candidates(t.float_profiles, t.float_levels))
    usable = publish_new(spark, "isotherm_levels", ops.usable_levels(candidates, t.float_levels))
    return ops.isotherm_crossings(candidates, usable)


def recent_profiles(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ops.recent_profiles(Tables(spark, folder).float_profiles, as_of)


def first_level(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.first_level(t.float_profiles, t.float_levels)


def point_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.point_columns(Tables(spark, folder).float_profiles)


def profiles_in_region(spark: SparkSession, folder: str) -> DataFrame:
    return ops.profiles_in_region(Tables(spark, folder).float_profiles)


def levels_in_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.levels_in_region(t.float_profiles, t.float_levels)


def monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly climatology of all good, current float profiles."""
    t = Tables(spark, folder)
    current = clean_profiles(t.float_profiles, t.float_files)
    return publish_new(spark, "monthly_climatology", climatology.monthly_climatology(current, t.float_levels))
