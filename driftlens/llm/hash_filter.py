"""A Bloom filter of hashes, filled by all tasks and merged block by block.

Each task notes for every bit whether one or several of its hashes set it.
The filter has a fixed largest size; a fuller filter only lets more hashes
through, which the caller settles exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of one filter block, the unit in which task filters are merged.
BLOCK_BITS = 1 << 16

#: Odd multipliers that spread a 64-bit hash into the two probe positions.
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def probe_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Filter positions of each hash, one row per probe; ``bits`` is a power of two."""
    shift = np.uint64(64 - bits.bit_length() + 1)
    return np.stack([(hashes * np.uint64(m)) >> shift for m in PROBES])


def holds(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the filter."""
    found = np.ones(len(hashes), bool)
    for positions in probe_positions(hashes, len(packed) * 8):
        found &= (packed[positions >> np.uint64(3)] >> (7 - (positions & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found


def _pack(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def filter_of(hashes: np.ndarray) -> np.ndarray:
    """Packed filter bits of hashes that are already at hand."""
    bits = 1 << max(16, (32 * max(len(hashes), 1) - 1).bit_length())
    flags = np.zeros(bits, bool)
    for positions in probe_positions(hashes, bits):
        flags[positions] = True
    return np.packbits(flags)


def hash_filter(hashes: DataFrame, column: str, repeated: bool, max_bytes: int = 1 << 23) -> np.ndarray:
    """Packed bits set by the rows' hashes; with ``repeated``, those set by more than one row.

    ``hashes`` has a long ``column`` without NULLs.  The filter has 32 bits
    per row, rounded up to a power of two, and at most ``max_bytes`` bytes.
    """
    rows = hashes.count()
    bits = 1 << max(16, min((32 * max(rows, 1) - 1).bit_length(), (max_bytes * 8).bit_length() - 1))

    def task_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            values, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64),
                                       return_counts=True)
            for positions in probe_positions(values, bits):
                hit, times = np.unique(positions, return_counts=True)
                twice[hit[(times > 1) | once[hit]]] = True
                twice[positions[counts > 1]] = True
                once[hit] = True
        for block in np.flatnonzero(once.reshape(-1, BLOCK_BITS).any(axis=1)):
            part = slice(block * BLOCK_BITS, (block + 1) * BLOCK_BITS)
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([_pack(once[part])]),
                                   pa.array([_pack(twice[part])])], ["block", "once", "twice"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        """A bit is repeated if one task repeats it or two tasks have it."""
        once = np.zeros(BLOCK_BITS // 8, np.uint8)
        twice = np.zeros(BLOCK_BITS // 8, np.uint8)
        for a, b in zip(frame["once"], frame["twice"]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            twice |= b | (once & a)
            once |= a
        return pd.DataFrame({"block": frame["block"].iloc[:1], "bits": [(twice if repeated else once).tobytes()]})

    merged = (hashes.select(F.col(column).cast("long"))
              .mapInArrow(task_filter, "block int, once binary, twice binary")
              .groupBy("block").applyInPandas(merge, "block int, bits binary"))
    packed = np.zeros(bits // 8, np.uint8)
    width = BLOCK_BITS // 8
    for row in merged.collect():
        packed[row.block * width:(row.block + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return packed


def may_hold(spark: SparkSession, packed: np.ndarray):
    """A column function: may this long hash be in the filter?"""
    shared = spark.sparkContext.broadcast(packed)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(holds(shared.value, values.to_numpy(np.int64).view(np.uint64)))

    return test
