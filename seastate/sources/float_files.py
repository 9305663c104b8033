"""Scanning raw float files: gzip tar archives and NetCDF profile files.

Inputs are frames of (path, content) rows as ``spark.read.format("binaryFile")``
gives them.  An archive cannot be split (gzip), so each archive is expanded by
the task that holds it, in memory, and every NetCDF member becomes its own row;
a repartition before decoding spreads the members over the cluster.  Decoding
runs in ``mapInArrow`` on Arrow batches: each file is read with
``seastate.sources.netcdf`` and becomes one row per profile in the layout of
the landed-profile table, ready for ``load_profiles``.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.sources import netcdf

MEMBER_SCHEMA = "archive string, path string, content binary, error string"
MEASURES = ("pres", "temp", "psal")


def _measure_schema(m: str) -> str:
    return (f"{m} array<float>, {m}_qc string, {m}_adjusted array<float>, {m}_adjusted_qc string, "
            f"{m}_adjusted_error array<float>")


PROFILE_SCHEMA = (
    "path string, archive string, file_hash string, profile_index int, reference_date_time string, "
    "date_creation string, date_update string, platform_number string, cycle_number int, data_centre string, "
    "dc_reference string, data_mode string, juld double, juld_qc string, inst_reference string, "
    "latitude double, longitude double, position_qc string, "
    + ", ".join(_measure_schema(m) for m in MEASURES) + ", error string")
# Character variables read once per file and once per profile (names matched case-insensitively).
FILE_TEXT = ("reference_date_time", "date_creation", "date_update")
PROFILE_TEXT = ("platform_number", "data_centre", "dc_reference", "data_mode", "juld_qc", "inst_reference",
                "position_qc")
PROFILE_NUMBERS = ("cycle_number", "juld", "latitude", "longitude")
FILL = 99999.0
# Some files spell the measures out.
LONG_NAMES = {"pressure": "pres", "temperature": "temp", "salinity": "psal"}


def _arrow_type(ddl: str) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
            "array<float>": pa.list_(pa.float32())}[ddl]


def _arrow_schema(ddl: str) -> pa.Schema:
    fields = [f.strip().split(" ", 1) for f in ddl.split(", ")]
    return pa.schema([(name, _arrow_type(kind)) for name, kind in fields])


MEMBER_ARROW = _arrow_schema(MEMBER_SCHEMA)
PROFILE_ARROW = _arrow_schema(PROFILE_SCHEMA)


def read_binary_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Files matching ``glob`` under ``path`` (any depth) as (path, content)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(path).select("path", "content"))


def _members(name: str, data: bytes):
    """(member path, bytes) of every ``.nc`` file in a tar archive, descending into nested archives."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)  # checks the whole archive, also behind its last member
    with tarfile.open(fileobj=io.BytesIO(data), mode="r:*") as tar:
        for m in tar:
            if not m.isfile():
                continue
            blob = tar.extractfile(m).read()
            if m.name.endswith(".nc"):
                yield m.name, blob
            elif m.name.endswith((".tgz", ".tar.gz", ".tar")):
                yield from _members(m.name, blob)


def _expand(batches):
    """One output batch per archive, so a batch of archives (at most
    ``spark.sql.execution.arrow.maxBytesPerBatch`` of input) never has to be
    held expanded all at once."""
    for batch in batches:
        for archive, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            name = archive.rsplit("/", 1)[-1]
            out = []
            try:
                for member, blob in _members(name, content):
                    out.append({"archive": name, "path": member, "content": blob})
            except (tarfile.TarError, EOFError, OSError, zlib.error) as exc:
                out.append({"archive": name, "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(out, schema=MEMBER_ARROW)


def archive_members(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per NetCDF member of each archive: archive name, member path and bytes.

    An archive that cannot be read to its end gives the members before the damage and a row
    with ``error`` set, without path or bytes.
    The members are repartitioned (to ``partitions`` if given) so decoding is
    not bound to the tasks that held the archives.
    """
    members = archives.select("path", "content").mapInArrow(_expand, MEMBER_SCHEMA)
    return members.repartition(partitions, "path") if partitions else members.repartition("path")


def _lookup(variables: dict) -> dict:
    """Variables by lower-case name, the measures under their short names."""
    named = {}
    for name, variable in variables.items():
        first, mark, rest = name.lower().partition("_")
        named[LONG_NAMES.get(first, first) + mark + rest] = variable
    return named


def _n_prof(v: dict) -> int:
    """Number of profiles: the N_PROF dimension, or 1 for files without one."""
    for var in v.values():
        for name, size in zip(var.dims, var.shape):
            if name.lower() == "n_prof":
                return size
    return 1


def _has_prof_dim(var) -> bool:
    return bool(var.dims) and var.dims[0].lower() == "n_prof"


def _text_per_profile(var, n_prof: int) -> list:
    a = np.asarray(var.data)
    if var.dims and var.dims[-1].lower() == "n_prof":
        return [None if x == b"\x00" else x.decode("latin-1") for x in a.reshape(-1).tolist()]
    if _has_prof_dim(var):
        return netcdf.char_rows(a.reshape(n_prof, -1))
    return netcdf.char_rows(a.reshape(1, -1)) * n_prof


def _levels(var, n_prof: int) -> np.ndarray:
    """(profiles, levels) view of a level variable; extra length-1 axes are dropped."""
    a = np.asarray(var.data)
    return a.reshape(n_prof, -1) if _has_prof_dim(var) else a.reshape(1, -1)


def _values(values: np.ndarray, var, mask: bool) -> list:
    vals = values.astype("float32")
    if not mask:
        return [float(x) for x in vals]
    fill = var.attrs.get("_FillValue")
    fill = float(np.asarray(fill).ravel()[0]) if fill is not None else FILL
    return [None if (np.isnan(x) or x == fill or x == FILL) else float(x) for x in vals]


def decode_profiles(path: str, data: bytes, mask: bool = False) -> list[dict]:
    """Profiles of one NetCDF float file as landed-profile rows (raw values unless ``mask``)."""
    v = _lookup(netcdf.read_classic(data))
    n_prof = _n_prof(v)
    file_text = {c: (netcdf.char_rows(np.asarray(v[c].data).reshape(1, -1))[0] if c in v else None)
                 for c in FILE_TEXT}
    text = {c: (_text_per_profile(v[c], n_prof) if c in v else [None] * n_prof) for c in PROFILE_TEXT}
    nums = {c: (np.atleast_1d(np.asarray(v[c].data)).reshape(-1).tolist() if c in v else [None] * n_prof)
            for c in PROFILE_NUMBERS}
    rows = []
    for i in range(n_prof):
        row = {"path": path, "profile_index": i, **file_text, **{c: text[c][i] for c in PROFILE_TEXT}}
        row["cycle_number"] = None if nums["cycle_number"][i] is None else int(nums["cycle_number"][i])
        for c in ("juld", "latitude", "longitude"):
            row[c] = None if nums[c][i] is None else float(nums[c][i])
        if mask:
            for c in PROFILE_NUMBERS:
                fill = v[c].attrs.get("_FillValue") if c in v else None
                fills = {FILL, 999999.0} | ({float(np.asarray(fill).ravel()[0])} if fill is not None else set())
                if row[c] is not None and (row[c] != row[c] or row[c] in fills):
                    row[c] = None
        for m in MEASURES:
            for name in (m, f"{m}_adjusted", f"{m}_adjusted_error"):
                row[name] = _values(_levels(v[name], n_prof)[i], v[name], mask) if name in v else None
            for name in (f"{m}_qc", f"{m}_adjusted_qc"):
                row[name] = ((netcdf.char_rows(_levels(v[name], n_prof)[i:i + 1])[0] or "")
                             if name in v else None)
        rows.append(row)
    return rows


def _decoder(mask: bool):
    def decode(batches):
        for batch in batches:
            out = []
            cols = [batch.column(c).to_pylist() for c in ("path", "archive", "file_hash", "content")]
            for path, archive, digest, content in zip(*cols):
                try:
                    rows = decode_profiles(path, content, mask)
                except (netcdf.NetCDFError, KeyError, ValueError, IndexError) as exc:
                    rows = [{"path": path, "profile_index": 0, "error": f"{type(exc).__name__}: {exc}"}]
                for r in rows:
                    r["archive"], r["file_hash"] = archive, digest
                    out.append(r)
            yield pa.RecordBatch.from_pylist(out, schema=PROFILE_ARROW)
    return decode


def scan_files(files: DataFrame, mask: bool = False) -> DataFrame:
    """Profiles of NetCDF float files given as (path, content[, archive]) rows.

    A file that cannot be read gives one row with ``error`` set, so it can be
    quarantined and retried instead of failing the job.
    """
    if "error" in files.columns:
        files = files.filter(F.col("error").isNull())
    if "archive" not in files.columns:
        files = files.withColumn("archive", F.lit(None).cast("string"))
    prepared = files.select("path", "archive", F.md5("content").alias("file_hash"), "content")
    return prepared.mapInArrow(_decoder(mask), PROFILE_SCHEMA)


def scan_profile_files(files: DataFrame) -> DataFrame:
    """Single-profile files (not ``*_prof.nc``): one row per file, raw values and codes."""
    return scan_files(files.filter(~F.col("path").endswith("_prof.nc")), mask=False)


def scan_multi_profile_files(files: DataFrame) -> DataFrame:
    """Multi-profile files (``*_prof.nc``): one row per profile, fill values masked to NULL."""
    return scan_files(files.filter(F.col("path").endswith("_prof.nc")), mask=True)
