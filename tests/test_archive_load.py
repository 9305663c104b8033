"""Loading raw float archives: which files load, what they hold, and that a second run adds nothing."""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib

import numpy as np
import pytest

from seastate.plans.archive_load import load_float_archives, load_plan
from seastate.sources import netcdf
from seastate.sources.tables import Tables


def _files(data):
    with tarfile.open(fileobj=io.BytesIO(gzip.decompress(data))) as tar:
        for member in tar:
            if member.name.endswith(".nc"):
                yield member.name, tar.extractfile(member).read()
            elif member.name.endswith(".tgz"):
                yield from _files(tar.extractfile(member).read())


def _expected(folder, spark):
    """Number of levels and sum of pressures per file name, read one archive after the other."""
    t = Tables(spark, folder)
    known = {r.basename for r in t.float_files.select("basename").collect()}
    out = {}
    for archive in t.float_archives.orderBy("name").collect():
        try:
            files = [] if archive.name in known else sorted(_files(bytes(archive.content)))
        except (tarfile.TarError, EOFError, OSError, zlib.error):
            continue
        for path, data in files:
            name = path.rsplit("/", 1)[-1]
            try:
                v = netcdf.read_classic(data)
                text = {c: netcdf.char_rows(v[c].data)[0].strip() for c in ("reference_date_time", "platform_number")}
                pressure = np.asarray(v["pressure"].data, dtype=float).ravel()
                fill = float(np.ravel(v["pressure"].attrs["_FillValue"])[0])
            except (netcdf.NetCDFError, KeyError):
                continue
            if name not in known and name not in out and len(text["reference_date_time"]) == 14 and text["platform_number"].isdigit():
                out[name] = (len(pressure), pytest.approx(pressure[pressure != fill].sum(), rel=1e-6))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loads_each_new_file_once(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    for _ in range(2):
        levels = load_float_archives(spark, folder, str(tmp_path))
        got = {r[0]: (r[1], r[2]) for r in levels.groupBy("basename").agg({"level_no": "count", "pressure": "sum"})
               .select("basename", "count(level_no)", "sum(pressure)").collect()}
        assert got and got == _expected(folder, spark)
    ledger = spark.read.parquet(f"{tmp_path}/float_files")
    assert ledger.filter("basename LIKE '%.nc'").select("run").distinct().count() == 1
    assert ledger.groupBy("basename").count().filter("count > 1").isEmpty()


def test_first_archive_wins_by_name_not_by_joined_path(spark):
    # Made-up archive names, of which one begins with the other.
    row = {"reference_date_time": "19500101000000", "platform_number": "1", "pres": [1.0], "error": None}
    rows = [(f"{a}/x.nc", a, *row.values()) for a in ("a.tgz-2", "a.tgz")]
    landed = spark.createDataFrame(rows, "path string, archive string, reference_date_time string, platform_number string, "
                                         "pres array<float>, error string")
    assert [tuple(r) for r in load_plan(landed).collect()] == [("a.tgz/x.nc", "x.nc", None)]
