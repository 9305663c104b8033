"""The NetCDF classic reader on a file laid out byte by byte from the format description."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from seastate.sources import float_files, netcdf


def _hand_made_file() -> bytes:
    # A tiny CDF-1 file assembled by hand for the test: one profile, three levels.
    def name(s):
        b = s.encode()
        return struct.pack(">i", len(b)) + b + b"\0" * ((4 - len(b) % 4) % 4)

    header = b"CDF\x01" + struct.pack(">i", 0)                       # magic, numrecs
    header += struct.pack(">ii", 10, 3)                               # NC_DIMENSION, 3 dims
    header += name("N_PROF") + struct.pack(">i", 1)
    header += name("N_LEVELS") + struct.pack(">i", 3)
    header += name("STRING8") + struct.pack(">i", 8)
    header += struct.pack(">ii", 0, 0)                                # no global attributes
    header += struct.pack(">ii", 11, 4)                               # NC_VARIABLE, 4 vars
    specs = [
        # name, dim ids, type, attributes, data bytes
        ("PLATFORM_NUMBER", [0, 2], 2, b"", b"6900123 "),
        ("PRES", [0, 1], 5, struct.pack(">ii", 12, 1) + name("_FillValue") + struct.pack(">iif", 5, 1, 99999.0),
         struct.pack(">fff", 5.0, 10.5, 99999.0)),
        ("PRES_QC", [0, 1], 2, b"", b"1 4\0"),
        ("JULD", [0], 6, b"", struct.pack(">d", 27028.75)),
    ]
    entries = []
    for vname, dims, kind, attrs, data in specs:
        e = name(vname) + struct.pack(">i", len(dims)) + b"".join(struct.pack(">i", d) for d in dims)
        e += attrs if attrs else struct.pack(">ii", 0, 0)
        e += struct.pack(">ii", kind, len(data))
        entries.append(e)
    offset = len(header) + sum(len(e) + 4 for e in entries)
    body, blobs = b"", b""
    for e, (_, _, _, _, data) in zip(entries, specs):
        body += e + struct.pack(">i", offset + len(blobs))
        blobs += data
    return header + body + blobs


def test_reader_decodes_hand_made_file():
    v = netcdf.read_classic(_hand_made_file())
    assert v["PRES"].shape == [1, 3] and v["PRES"].dims == ["N_PROF", "N_LEVELS"]
    assert np.allclose(v["PRES"].data, [[5.0, 10.5, 99999.0]])
    assert float(v["PRES"].attrs["_FillValue"][0]) == 99999.0
    assert netcdf.char_rows(v["PLATFORM_NUMBER"].data) == ["6900123 "]
    assert float(v["JULD"].data[0]) == 27028.75


def test_profile_rows_from_hand_made_file():
    raw = float_files.decode_profiles("x/R6900123_001.nc", _hand_made_file(), mask=False)[0]
    assert raw["platform_number"] == "6900123 " and raw["pres"] == [5.0, 10.5, 99999.0]
    assert raw["pres_qc"] == "1 4" and raw["temp"] is None and raw["juld"] == 27028.75
    masked = float_files.decode_profiles("x/R6900123_001.nc", _hand_made_file(), mask=True)[0]
    assert masked["pres"] == [5.0, 10.5, None]


@pytest.mark.parametrize("data", [b"", b"CDF\x03" + b"\0" * 20, b"CDF\x01" + b"\0" * 3, _hand_made_file()[:60]])
def test_truncated_or_foreign_bytes_raise_a_format_error(data):
    # Made-up damaged files for the test.
    with pytest.raises(netcdf.NetCDFError):
        netcdf.read_classic(data)
