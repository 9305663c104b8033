"""Legs, climatology, yearly match-ups, record gaps, profile tests and table repairs."""

from __future__ import annotations

import datetime as dt

import pytest
from seastate.operators import (calibration, climatology, monthly_weather, repair, station_gaps,
                                tracks)


def test_gaps_of_open_closed_and_silent_stations(spark):
    day = lambda n: dt.date(2024, 1, n)
    stations = spark.createDataFrame(
        [(1, True, day(1), day(8)), (2, False, None, day(20)), (3, True, day(1), day(4)), (4, True, None, day(9))],
        "code long, operating boolean, start date, updated date")
    records = spark.createDataFrame(
        [(s, dt.datetime(2024, 1, n, 12)) for s, n in ((1, 3), (1, 3), (1, 4), (1, 30), (2, 5), (2, 9), (9, 1))],
        "station long, datetime timestamp")
    got = sorted(tuple(r) for r in station_gaps.station_gaps(stations, records).collect())
    assert got == [(1, day(1), day(2), 2), (1, day(5), day(7), 3), (2, day(6), day(8), 3), (3, day(1), day(3), 3)]


def test_a_leg_goes_on_over_midnight_and_ends_at_a_pause(spark):
    start = dt.datetime(2024, 1, 1, 23, 50)
    rows = [(i, 7, start + dt.timedelta(minutes=m), None, None, 0.0, lon, t, None)
            for i, (m, lon, t) in enumerate([(0, 179.9, 20.0), (20, -179.9, None), (49, -179.8, 22.0), (79, -179.7, 5.0)])]
    fixes = spark.createDataFrame(rows, "id long, ship int, datetime timestamp, date string, time string, latitude double, "
                                        "longitude double, temperature double, salinity double")
    first, second = sorted(tracks.track_legs(fixes).collect(), key=lambda r: r.started)
    assert (first.n_fixes, first.start_longitude, first.end_longitude) == (3, 179.9, -179.8)
    assert first.distance == pytest.approx(0.3 * 111_195.08, rel=1e-6)
    assert (first.temperature, first.salinity) == (21.0, None)
    assert (second.n_fixes, second.distance, second.temperature) == (1, 0.0, 5.0)


def test_newest_ledger_entry_takes_over_the_profiles(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    files = spark.createDataFrame([(1, "a.nc", at(1)), (2, "a.nc", at(2)), (3, "a.nc", at(2)), (4, None, at(1)), (5, None, at(2))],
                                  "id long, basename string, db_insertion timestamp")
    profiles = spark.createDataFrame([(10, 1), (11, 3), (12, 4), (13, None), (14, 99)], "id long, file_id long")
    linked = repair.relink_profiles(profiles, repair.replaced_entries(files))
    assert sorted(tuple(r) for r in linked.collect()) == [(10, 3), (11, 3), (12, 4), (13, None), (14, 99)]


def test_months_by_hand_and_repeated_rows(spark):
    columns = ["precipitation_amount", "dry_bulb_temperature", "max_air_temperature", "min_air_temperature", "relative_humidity",
               "air_pressure", "wind_from_direction", "wind_speed", "insolation"]
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = [(1, at(1, 0), 2.0, 280.0, 290.0, 270.0, 0.5, 1e5, 270.0, 4.0, None),
            (1, at(1, 0), 4.0, 282.0, None, 272.0, 0.7, 1e5, 270.0, 6.0, None),
            (1, at(2, 0), None, float("nan"), 295.0, 275.0, None, 1e5, 0.0, 5.0, 7.0)]
    frame = spark.createDataFrame(rows, "station long, datetime timestamp, " + ", ".join(f"{c} double" for c in columns))
    want = (1, dt.date(2024, 1, 1), 2, 3.0, 1, 281.0, 295.0, 271.0, 0.6, 1e5, 5.0, 2.5, -2.5, 7.0, 1)
    for table in (frame, frame.unionByName(frame)):
        assert tuple(monthly_weather.monthly_weather(table).first()) == pytest.approx(want)


def test_offsets_apply_to_all_fixes_of_the_year(spark):
    rows = [(1, 7, dt.datetime(2023, 5, 1), None, None, 20.0, 35.0), (2, 7, None, "2023-06-01", " 10:00:00", 99999.0, None),
            (3, 7, dt.datetime(2022, 5, 1), None, None, 20.0, 35.0), (4, 7, None, None, None, 20.0, 35.0)]
    fixes = spark.createDataFrame(rows, "id long, ship int, datetime timestamp, date string, time string, temperature double, salinity double")
    offsets = spark.createDataFrame([(7, 2023, 0.5, None)], "ship int, year int, dtemp double, dsal double")
    got = {r.id: (r.temperature, r.salinity, r.dtemp) for r in calibration.calibrate_tracks(fixes, offsets).collect()}
    assert got == {1: (20.5, 35.0, 0.5), 2: (99999.0, None, 0.5), 3: (20.0, 35.0, None), 4: (20.0, 35.0, None)}
