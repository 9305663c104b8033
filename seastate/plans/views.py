"""The observation views as temporary SQL views, for users who query with ``spark.sql``.

``register_views(spark, folder)`` reads the folder's tables and registers each
selection under its name, so ``spark.sql("SELECT * FROM isotherm_candidates")``
plans the same DataFrame the Python API returns (filters still reach the scans).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from seastate.operators import casts, floats, maintenance
from seastate.sources.tables import Tables

STORED = ("float_files", "float_profiles", "float_levels", "landed_profiles", "ship_tracks", "ships",
          "callsigns", "cruises", "cast_stations", "cast_samples", "cast_sample_flags", "weather_reports")


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the stored tables and the derived views; return the registered names."""
    t = Tables(spark, folder)
    views = {name: getattr(t, name) for name in STORED}
    p, lv = views["float_profiles"], views["float_levels"]
    views.update({
        "good_profiles": floats.good_profiles(p),
        "good_temperature_levels": floats.good_temperature_levels(lv),
        "recent_profiles": floats.recent_profiles(p),
        "recent_levels": maintenance.recent_levels(maintenance.qualifying_recent_levels(p, lv), p),
        "isotherm_candidates": floats.isotherm_candidates(p, lv),
        "profiles_in_region": floats.profiles_in_region(p),
        "levels_in_region": floats.levels_in_region(p, lv),
        "cruise_stations": casts.cruise_stations(views["cruises"], views["cast_stations"]),
        "cast_data_with_flags": casts.cast_data_with_flags(views["cast_samples"], views["cast_sample_flags"],
                                                           views["cast_stations"]),
        "cruise_data_with_flags": casts.cruise_data_with_flags(views["cruises"], views["cast_stations"],
                                                               views["cast_samples"], views["cast_sample_flags"]),
        "good_cast_data": casts.good_cast_data(views["cruises"], views["cast_stations"], views["cast_samples"],
                                               views["cast_sample_flags"]),
        "ship_callsigns": casts.ship_callsigns(views["ships"], views["callsigns"]),
    })
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
