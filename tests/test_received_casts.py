"""Received cast files: what loads, compared with a plain reader, and that later runs continue."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import numpy as np
import pytest

from seastate.plans.received_casts import load_cast_files
from seastate.plans.table_store import TableStore
from seastate.sources.cnv import parse_received
from seastate.sources.tables import Tables


def read_cast(data: bytes):
    """Header values and scans of one file, or None if it is not complete."""
    text = data.decode("latin-1").replace("\r\n", "\n")
    head, mark, body = text.partition("\n*END*")
    cells = [line.split() for line in body.split("\n")[1:] if line.strip()]
    value = lambda label: (re.findall(rf"^[*#]+ *{label} *[:=](.*)$", head, re.M) or [""])[0].strip()
    columns = {code: int(n) for n, code in re.findall(r"^# name (\d+) = ([^:\s]*):", head, re.M)}
    degrees = lambda v: (lambda d, m, h: (float(d) + float(m) / 60) * (-1 if h in "SW" else 1))(*v.split())
    try:
        when = dt.datetime.strptime(value(r"NMEA UTC \(Time\)"), "%b %d %Y %H:%M:%S")
        place = degrees(value("NMEA Latitude")), degrees(value("NMEA Longitude"))
        numbers = [[float(c) for c in row] for row in cells]
        picked = [columns[c] for c in ("timeS", "prDM", "t090C", "sal00")]
        complete = mark and value("Cruise") and len(numbers) == int(value("nvalues")) and {len(r) for r in numbers} <= {len(columns)}
    except (ValueError, KeyError, TypeError):
        return None
    if not complete:
        return None
    bad = float(value("bad_flag") or "nan")
    scans = [tuple(None if row[i] == bad else float(np.float32(row[i])) for i in picked) for row in numbers]
    return value("Cruise"), when, *place, scans


def expected(t):
    files = t.cast_files.collect()
    known = {r.file_hash.strip().lower() for r in files if r.file_hash}
    names = {r.name for r in t.cruises.collect()}
    first = {}
    for r in sorted((r for r in files if r.content is not None), key=lambda r: r.path):
        first.setdefault(hashlib.md5(r.content).hexdigest(), r)
    out = {}
    for digest, r in first.items():
        cast = None if digest in known else read_cast(bytes(r.content))
        for i, scan in enumerate(cast[4] if cast else []):
            out[digest, i] = (r.path, cast[0], cast[0] not in names, cast[1], pytest.approx(cast[2]), pytest.approx(cast[3]), *scan)
    return out


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_loads_each_new_cast_once(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    want = expected(Tables(spark, folder))
    for _ in range(2):
        got = {(r.file_hash, r.sample_no): (r.path, r.cruise, r.new_cruise, r.datetime, r.latitude, r.longitude, r.time_s,
                                            r.pressure, r.temperature, r.salinity) for r in load_cast_files(spark, folder, str(tmp_path)).collect()}
        assert got and got == want
    store = TableStore(spark, str(tmp_path))
    assert len(store.parts("cast_files")) == 1  # the second run added nothing
    links = store.read("cast_samples").select("station_id").distinct().join(
        store.read("cast_stations").withColumnRenamed("id", "station_id"), "station_id")
    assert links.count() == store.read("cast_files").count()


def test_reasons(spark):
    # Made-up files for the test, each with one fault.
    head = ["** Cruise: A", "* NMEA UTC (Time) = Mar 09 2023 09:44:39", "* NMEA Latitude = 24 30.00 S", "* NMEA Longitude = 025 00.00 W",
            "# nvalues = 1", "# name 0 = timeS: t", "# name 1 = prDM: p", "# name 2 = t090C: t", "# name 3 = sal00: s"]
    def file(skip=None, scans="1 2 3 4\n", end="*END*\n"):
        return "".join(line + "\r\n" for line in head if skip is None or skip not in line) + end + scans
    cases = {"good": (file(), None), "end": (file(end=""), "no_end"), "cruise": (file().replace("e: A", "e: "), "no_cruise"),
             "time": (file("UTC"), "no_datetime"), "place": (file("Latitude"), "no_position"), "column": (file("sal00"), "no_column"),
             "short": (file(scans=""), "bad_scans"), "word": (file(scans="1 2 x 4\n"), "bad_scans"), "gap": (file(scans="1 2 4\n"), "bad_scans")}
    rows = [(name, name, text.encode("latin-1")) for name, (text, _) in cases.items()]
    got = parse_received(spark.createDataFrame(rows, "path string, file_hash string, content binary")).collect()
    assert {r.path: r.reason for r in got} == {name: reason for name, (_, reason) in cases.items()}
    good = next(r for r in got if r.path == "good")
    assert (good.latitude, good.longitude, good.salinity) == (-24.5, -25.0, [4.0])
