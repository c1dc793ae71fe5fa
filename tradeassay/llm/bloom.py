"""A Bloom filter for 64-bit hashes, built with Spark and probed in tasks with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_BITS_PER_HASH = 256
# Cap the filter at 32 MB. Past the cap, false positives increase but there are no false negatives.
_MAX_BITS = 2**28
# Each probe reads the hash at a different bit offset.
_PROBE_SHIFTS = (0, 16, 32)


def build_filter(df: DataFrame, column: str, expected_items: int) -> np.ndarray:
    """Build a Bloom filter for a column of about ``expected_items`` hashes, as a uint64 bitset."""
    num_bits = min(
        1 << (max(expected_items, 1) * _BITS_PER_HASH).bit_length(), _MAX_BITS
    )
    probes = (
        shiftrightunsigned(column, shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    nonzero_cells = (
        df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset.view(np.uint64)


def probe_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the filter, which may include false positives."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> shift) & (64 * len(bitset) - 1)
        is_set = (bitset[bit >> 6] >> (bit & 63)) & 1 == 1
        indices, hashes = indices[is_set], hashes[is_set]
    return indices
