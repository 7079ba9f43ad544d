"""Poisson bootstrap resampling that runs on executors, one block of scores at a time.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DRAWS_PER_BATCH = 1 << 20
BLOCK_COUNTS = ("pos", "neg", "inner_wins")


def _block_counts(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """Return both class totals and the positives' Mann-Whitney U for each row of score-ordered class counts."""
    return np.stack(
        [
            pos.sum(axis=1),
            neg.sum(axis=1),
            (pos * (neg.cumsum(axis=1) - neg / 2)).sum(axis=1),
        ]
    )


def resample_block(block: pa.Table, keys: Sequence[str], n_resamples: int) -> pa.Table:
    """Return a block's observed counts as ``resample`` 0, followed by its counts in each bootstrap resample.

    Each original row has a Poisson(1) weight, so a count of n identical rows is drawn from Poisson(n).
    """
    block = block.sort_by("probability")
    counts = np.stack([block["pos"].to_numpy(), block["neg"].to_numpy()])[:, None]
    rng = np.random.default_rng(block["seed"][0].as_py() % 2**64)
    batch_size = max(DRAWS_PER_BATCH // len(block), 1)
    batches = [_block_counts(*counts)]
    for start in range(0, n_resamples, batch_size):
        batches.append(
            _block_counts(
                *rng.poisson(
                    counts, (2, min(batch_size, n_resamples - start), len(block))
                )
            )
        )

    result = block.select(list(keys)).take(np.zeros(n_resamples + 1, int))
    result = result.append_column(
        "resample", pa.array(range(n_resamples + 1), pa.int32())
    )
    for name, values in zip(BLOCK_COUNTS, np.concatenate(batches, axis=1), strict=True):
        result = result.append_column(name, pa.array(values, pa.float64()))
    return result
