"""A size-bounded Bloom filter for pruning non-matching keys before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.scratch import Workspace

KEYS_PER_CELL = 4
MAX_CELLS = 1 << 21
BIT_SHIFTS = (0, 6, 12)


def build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter, capped at 16 MB, from the 64-bit hashes in the `key` column.

    Too many keys raise the false positive rate. The downstream join removes false positives.
    """
    n_cells = min(MAX_CELLS, keys.count() // KEYS_PER_CELL + 4096)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    cell_index = F.expr(
        f"int(shiftright(shiftrightunsigned(key, 32) * {n_cells}, 32)) AS cell"
    )
    workspace = Workspace(keys.sparkSession, "bloom")
    cell_bits = workspace.store(
        keys.groupBy(cell_index).agg(F.expr(f"bit_or({bitmask_expr}) AS bits"))
    )
    populated_cells = cell_bits.toArrow()
    workspace.release(cell_bits)
    cells = np.zeros(n_cells, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def may_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test unsigned `keys` for membership, with occasional false positives but no false negatives."""
    cell_index = ((keys >> np.uint64(32)) * np.uint64(len(cells))) >> np.uint64(32)
    bitmask = np.zeros_like(keys)
    for shift in BIT_SHIFTS:
        bitmask |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return (cells[cell_index.view(np.int64)] & bitmask) == bitmask
