"""Reading CTD .cnv cast text: header forms, defaults, bad flags and time fallbacks."""

from __future__ import annotations

import datetime as dt

from seastate.sources import cnv


def test_header_forms(spark):
    # Made-up cast file for the test.
    text = ("* FileName = x.cnv\n* NMEA Latitude = 23 15.30 S\n* NMEA Longitude = 042 30.12 W\n"
            "* NMEA UTC (Time) = Jan 15 2024 12:30:45\n# name 0 = prDM: P\n# name 1 = t090C: T\n"
            "# bad_flag = -9.990e-29\n*END*\n 1.0  20.5\n\n 2.0 -9.990e-29\r\n")
    df = spark.createDataFrame([("a/x.cnv", text)], "path string, value string")
    r = cnv.parse_cnv(df, {"cruise": "DEFAULT"}).collect()[0]
    assert r.cruise == "DEFAULT" and r.filename == "x.cnv"
    assert abs(r.latitude + 23.255) < 1e-9 and abs(r.longitude + 42.502) < 1e-9
    assert r.datetime == dt.datetime(2024, 1, 15, 12, 30, 45)
    assert r.pressure == [1.0, 2.0] and r.temperature == [20.5, None] and r.time_s is None


def test_time_fallbacks(spark):
    # Made-up cast headers for the test.
    base = "# name 0 = prDM: P\n*END*\n 1.0\n"
    texts = [("a.cnv", "* System UTC = Feb 02 2023 01:02:03\n" + base),
             ("b.cnv", "# start_time = Mar 03 2022 04:05:06 [Instrument's time stamp, header]\n" + base),
             ("c.cnv", "* NMEA UTC (Time) = Jan 01 2021 00:00:01\n* System UTC = Feb 02 2023 01:02:03\n" + base),
             ("d.cnv", base)]
    df = spark.createDataFrame(texts, "path string, value string")
    got = {r.filename: r.datetime for r in cnv.parse_cnv(df).collect()}
    assert got == {"a.cnv": dt.datetime(2023, 2, 2, 1, 2, 3), "b.cnv": dt.datetime(2022, 3, 3, 4, 5, 6),
                   "c.cnv": dt.datetime(2021, 1, 1, 0, 0, 1), "d.cnv": None}


def test_load_casts_once(spark, tmp_path):
    import glob

    from seastate.plans import cast_load
    from seastate.session import checkpoint_root

    # Made-up cast files for the test; b.cnv repeats a.cnv's bytes under another name.
    cast = ("* FileName = a.cnv\n* NMEA Latitude = -10.5\n* NMEA Longitude = 30.25\n"
            "* NMEA UTC (Time) = Jan 15 2024 12:30:45\n** Cruise: CR1\n** Station: 7\n"
            "# name 0 = timeS: t\n# name 1 = prDM: p\n# name 2 = t090C: T\n# name 3 = sal00: S\n*END*\n"
            "0.0 1.0 25.0 35.0\n1.0 2.0 24.5 35.1\n")
    other = cast.replace("CR1", "CR2").replace("a.cnv", "c.cnv")
    for name, text in (("a.cnv", cast), ("b.cnv", cast), ("c.cnv", other)):
        (tmp_path / name).write_text(text)
    cruises = spark.createDataFrame([(1, 9000001, "CR1")], "id long, ship_id int, name string")
    first = cast_load.load_casts(spark, str(tmp_path), cruises)
    rows = first.collect()
    assert len(rows) == 2 and all(r.n_samples == 2 for r in rows)
    cruise_ids = sorted(r.cruise_id for r in rows)
    assert cruise_ids[0] == 1 and cruise_ids[1] > 1  # CR1 found, CR2 created
    ledgers = glob.glob(f"{checkpoint_root(spark)}/load_casts/*/cast_files")
    ledger = spark.read.parquet(*ledgers)
    again = cast_load.load_casts(spark, str(tmp_path), cruises, ledger=ledger)
    assert again.count() == 0


def test_header_fields_are_found_once_per_file_not_per_scan(spark):
    casts = cnv.parse_cnv(spark.createDataFrame([("a.cnv", "")], "path string, value string"))
    plan = casts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"name\s+\d+") == 1 and plan.count("bad_flag") == 1
