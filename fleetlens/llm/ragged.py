"""Arrays of arrays as one flat numpy array with starts and lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[i]:starts[i] + lengths[i]]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def offsets(lengths) -> np.ndarray:
    """Prefix sums of ``lengths`` with a leading 0."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def list_array(flat: np.ndarray, lengths) -> pa.Array:
    """An Arrow list column from its flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), pa.array(flat))
