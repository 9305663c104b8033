"""Ship track jobs over a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.operators import calibration, matchup
from seastate.operators import tracks as ops
from seastate.plans.io import publish_new
from seastate.sources.tables import Tables


def great_circle_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ops.great_circle_distance(Tables(spark, folder).ship_tracks)


def track_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Derive every fix's speed and write it onto a new version of the track table."""
    tracks = Tables(spark, folder).ship_tracks
    stored = publish_new(spark, "track_speed", ops.with_speed(tracks).select(*tracks.columns))
    return stored.select("id", "ship", "datetime", "speed")


def backfill_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing fix times from the logged strings and write a new version of the track table."""
    stored = publish_new(spark, "backfill_datetime", ops.backfill_datetime(Tables(spark, folder).ship_tracks))
    return stored.select("id", "ship", "datetime")


def speed_resume_point(spark: SparkSession, folder: str) -> DataFrame:
    return ops.speed_resume_point(Tables(spark, folder).ship_tracks)


def track_slice(spark: SparkSession, folder: str) -> DataFrame:
    tracks = Tables(spark, folder).ship_tracks
    return ops.track_slice(tracks, limits=publish_new(spark, "slice_limits", ops.slice_limits(tracks)))


def track_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous legs of each ship's track."""
    return ops.track_legs(Tables(spark, folder).ship_tracks)


def calibrate_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the track table with each ship's yearly offsets from the floats applied.

    The offsets, a row per ship and year, are stored first, so Spark knows their size when it joins them.
    """
    t = Tables(spark, folder)
    offsets = publish_new(spark, "yearly_offsets", matchup.matchup_report_by_year(t.float_profiles, t.float_levels, t.ship_tracks))
    return publish_new(spark, "calibrate_tracks", calibration.calibrate_tracks(t.ship_tracks, offsets))
