"""Reading NetCDF classic files (CDF-1 and CDF-2) from bytes.

Float profile files use the classic format: a big-endian header listing
dimensions, attributes and variables with their offsets, followed by the
variable data.  ``read_classic`` returns each variable as a NumPy array; it is
run inside Spark tasks on file contents and never opens a file itself.
"""

from __future__ import annotations

import struct

import numpy as np

_DIMENSION, _VARIABLE, _ATTRIBUTE = 10, 11, 12
# NetCDF classic external types: code -> (NumPy big-endian dtype, size in bytes).
TYPES = {1: (">i1", 1), 2: ("S1", 1), 3: (">i2", 2), 4: (">i4", 4), 5: (">f4", 4), 6: (">f8", 8)}


class NetCDFError(ValueError):
    """The bytes are not a readable NetCDF classic file."""


class Variable:
    __slots__ = ("name", "dims", "shape", "attrs", "data")

    def __init__(self, name, dims, shape, attrs, data):
        self.name, self.dims, self.shape, self.attrs, self.data = name, dims, shape, attrs, data


class _Cursor:
    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def take(self, n: int) -> bytes:
        if self.pos + n > len(self.data):
            raise NetCDFError("header runs past the end of the file")
        out = self.data[self.pos:self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def int64(self) -> int:
        return struct.unpack(">q", self.take(8))[0]

    def padded(self, n: int) -> bytes:
        out = self.take(n)
        self.take((4 - n % 4) % 4)
        return out

    def name(self) -> str:
        return self.padded(self.int32()).decode("utf-8")


def _attributes(cur: _Cursor) -> dict:
    tag, n = cur.int32(), cur.int32()
    if tag not in (0, _ATTRIBUTE):
        raise NetCDFError("bad attribute list")
    attrs = {}
    for _ in range(n):
        name, nc_type, count = cur.name(), cur.int32(), cur.int32()
        if nc_type not in TYPES:
            raise NetCDFError(f"unknown type {nc_type}")
        dtype, size = TYPES[nc_type]
        raw = cur.padded(count * size)
        attrs[name] = raw.decode("latin-1") if nc_type == 2 else np.frombuffer(raw, dtype).astype(dtype[1:])
    return attrs


def read_classic(data: bytes) -> dict[str, Variable]:
    """All variables of a NetCDF classic file, keyed by name."""
    if len(data) < 8 or data[:3] != b"CDF" or data[3] not in (1, 2):
        raise NetCDFError("not a NetCDF classic file")
    wide = data[3] == 2
    cur = _Cursor(data)
    cur.take(4)
    numrecs = cur.int32()
    tag, n = cur.int32(), cur.int32()
    if tag not in (0, _DIMENSION):
        raise NetCDFError("bad dimension list")
    dims = [(cur.name(), cur.int32()) for _ in range(n)]
    _attributes(cur)
    tag, n = cur.int32(), cur.int32()
    if tag not in (0, _VARIABLE):
        raise NetCDFError("bad variable list")
    specs = []
    for _ in range(n):
        name = cur.name()
        dimids = [cur.int32() for _ in range(cur.int32())]
        attrs = _attributes(cur)
        nc_type, vsize = cur.int32(), cur.int32()
        begin = cur.int64() if wide else cur.int32()
        if nc_type not in TYPES or any(d >= len(dims) for d in dimids):
            raise NetCDFError(f"bad variable {name}")
        specs.append((name, dimids, attrs, nc_type, vsize, begin))
    record_vars = [s for s in specs if s[1] and dims[s[1][0]][1] == 0]
    rec_size = sum(s[4] for s in record_vars) if len(record_vars) > 1 else (record_vars[0][4] if record_vars else 0)
    out = {}
    for name, dimids, attrs, nc_type, vsize, begin in specs:
        dtype, size = TYPES[nc_type]
        shape = [dims[d][1] for d in dimids]
        if dimids and shape[0] == 0:
            shape[0] = numrecs
            per = int(np.prod(shape[1:])) if len(shape) > 1 else 1
            chunks = [data[begin + r * rec_size: begin + r * rec_size + per * size] for r in range(numrecs)]
            raw = b"".join(chunks)
        else:
            count = int(np.prod(shape)) if shape else 1
            raw = data[begin:begin + count * size]
        expected = int(np.prod(shape)) * size if shape else size
        if len(raw) != expected:
            raise NetCDFError(f"data of {name} runs past the end of the file")
        arr = np.frombuffer(raw, dtype).reshape(shape) if shape else np.frombuffer(raw, dtype)[0]
        out[name] = Variable(name, [dims[d][0] for d in dimids], shape, attrs, arr)
    return out


def char_rows(arr: np.ndarray) -> list:
    """Rows of a character array as text; trailing NULs dropped, an all-NUL row is None."""
    a = np.asarray(arr)
    if a.ndim == 0:
        a = a.reshape(1, 1)
    elif a.ndim == 1:
        a = a.reshape(1, -1)
    rows = []
    for row in a.reshape(-1, a.shape[-1]):
        raw = b"".join(row.tolist()).rstrip(b"\x00")
        rows.append(raw.decode("latin-1") if raw else None)
    return rows
