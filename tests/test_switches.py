"""Opt-in switches for comparing with tables made under older rules, next to the defaults."""

from __future__ import annotations

import datetime as dt

import pytest
from seastate.sources import landed


def test_whole_days(spark):
    df = spark.createDataFrame([("p", 0, "19500101000000", 27028.75)],
                               "path string, profile_index int, reference_date_time string, juld double")
    assert landed.julian_to_timestamp(df, whole_days=True).collect()[0].datetime == dt.datetime(2024, 1, 1)


def test_drop_empty_levels_tested_measures(spark):
    rows = [("a/1_prof.nc", 0, [5.0, 10.0, 15.0], [20.0, None, None], [35.0, 35.1, None])]
    df = spark.createDataFrame(rows, "path string, profile_index int, pres array<float>, temp array<float>, "
                                     "psal array<float>")
    for c in ("pres_qc", "temp_qc", "psal_qc"):
        df = df.withColumn(c, df.path.substr(1, 0))
    assert [r.level_no for r in landed.drop_empty_levels(df).collect()] == [0]
    assert sorted(r.level_no for r in landed.drop_empty_levels(df, ("temp", "psal")).collect()) == [0, 1]
