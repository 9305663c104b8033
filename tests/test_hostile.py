"""Every job runs to the end on tables seeded with extreme and malformed values."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile

import pandas as pd
import pytest

from seastate.__main__ import jobs

TABLES = ["float_files", "float_profiles", "float_levels", "landed_profiles", "ship_tracks", "ships", "callsigns",
          "cruises", "cast_files", "cast_stations", "cast_samples", "cast_sample_flags", "weather_reports",
          "weather_stations", "weather_records", "pages", "float_archives"]


def _spoil(frame: pd.DataFrame, column: str, values: list) -> pd.DataFrame:
    """Overwrite the first rows of ``column`` with ``values`` (made-up bad values for the test)."""
    frame = frame.copy()
    for i, v in enumerate(values[:len(frame)]):
        frame.at[frame.index[i], column] = v
    return frame


@pytest.fixture(scope="module")
def hostile(odd):
    out = tempfile.mkdtemp(prefix="seastate-hostile-")
    bad = [math.nan, math.inf, -math.inf, 1e300, -1e300]
    for name in TABLES:
        src = os.path.join(odd, f"{name}.parquet")
        frame = pd.read_parquet(src)
        if name == "float_profiles":
            frame = _spoil(frame, "latitude", bad)
            frame = _spoil(frame, "longitude", list(reversed(bad)))
        elif name == "float_levels":
            for c in ("pressure", "temperature", "salinity"):
                frame = _spoil(frame, c, [math.nan, math.inf, -math.inf, 3.4e38, -3.4e38])
        elif name == "ship_tracks":
            frame = _spoil(frame, "latitude", bad)
            frame = _spoil(frame, "longitude", bad[1:] + bad[:1])
            frame = _spoil(frame, "date", ["9999-99-99", "", "2023-02-30", "x", None])
        elif name == "landed_profiles":
            frame = _spoil(frame, "juld", bad)
            frame = _spoil(frame, "platform_number", ["99999999999999999999", "-", "1e5", " ", "６"])
            frame = _spoil(frame, "reference_date_time", ["99999999999999", "", "1950010100000Z", None, "0"])
        elif name == "weather_reports":
            page = ("<pre>\n" + "-" * 20 + "\nT\n" + "-" * 20 + "\nName : X\nLatitude : 1e400\nLongitude : NaN\n"
                    "Altitude : -\nEstação Operante\nSince : 31/02/2020\n" + "-" * 20 + "\nN\n" + "-" * 20
                    + "\nh\n1;01/01/2023;2500;1e400;NaN;-;;;;;;999999999999;inf;;\n;;;;\n</pre>")
            frame = _spoil(frame, "content", [page, "<pre></pre>", "", "<pre>" + "-" * 200 + "</pre>"])
        frame.to_parquet(os.path.join(out, f"{name}.parquet"), index=False)
    yield out
    shutil.rmtree(out, ignore_errors=True)


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_survives_bad_values(spark, hostile, name):
    jobs()[name](spark, hostile).write.format("noop").mode("overwrite").save()
