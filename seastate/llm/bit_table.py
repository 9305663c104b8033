"""A set of 64-bit hashes as a table of bits, small enough to be broadcast whatever the set's size.

A hash that is in the set is always found.  Others are found by mistake, the more often the more
of the table is filled, so what passes needs an exact check later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.textarrays import mix

TABLE_BITS = 27
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _PAIR + second)


class BitTable:
    """One bit for each value of a hash's first ``TABLE_BITS`` bits."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray):
        self.table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
        self.table[slots] = bits

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Which of the hashes may be in the set."""
        slot = keys >> np.uint64(64 - TABLE_BITS)
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def bit_table(members: DataFrame, columns: list[str]) -> Broadcast:
    """The set of the hashes in one column, or of the pair keys of two."""
    def place(batches):
        for batch in batches:
            keys = [batch.column(c).to_numpy().view(np.uint64) for c in columns]
            slot = (keys[0] if len(keys) == 1 else pair_keys(*keys)) >> np.uint64(64 - TABLE_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array((slot >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (slot & np.uint64(63))).view(np.int64))],
                ["slot", "bits"])

    found = (members.select(columns).mapInArrow(place, "slot long, bits long")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    return members.sparkSession.sparkContext.broadcast(
        BitTable(found.column("slot").to_numpy(), found.column("bits").to_numpy().view(np.uint64)))
