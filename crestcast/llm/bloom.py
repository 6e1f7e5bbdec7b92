"""A bounded-size Bloom filter for pruning most non-matching rows before a join.

The filter has no false negatives. Too many keys raise the false positive rate, which affects
performance but not results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has between 2**16 and 2**22 64-bit cells (0.5 MB to 32 MB).
_MIN_CELL_BITS, _MAX_CELL_BITS = 16, 22
# A key's low bits select its cell. The six bits at each of these offsets select a bit in that cell.
_PROBE_SHIFTS = (40, 46, 52, 58)


def build_bloom_filter(df: DataFrame, key_col: str, count: int) -> Broadcast:
    """Build and broadcast a filter over about `count` uniformly distributed 64-bit hashes."""
    cells = np.zeros(
        1 << np.clip(count.bit_length() + 2, _MIN_CELL_BITS, _MAX_CELL_BITS), np.int64
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_col}, {n}) & 63))" for n in _PROBE_SHIFTS
    )
    by_cell = df.groupBy(F.col(key_col).bitwiseAND(len(cells) - 1).alias("cell"))
    cell_masks = by_cell.agg(F.bit_or(F.expr(mask)).alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(cells)


def probe_bloom_filter(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the filter might contain."""
    keys = keys.view(np.int64)
    cell_masks = cells.take(keys & (len(cells) - 1))
    matches = np.flatnonzero(cell_masks != 0)
    for shift in _PROBE_SHIFTS:
        matches = matches[
            (cell_masks[matches] >> (keys[matches] >> shift & 63)) & 1 == 1
        ]
    return matches
