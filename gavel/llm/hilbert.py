"""Positions of points along a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of every grid cell along the Hilbert curve through a grid of ``2**bits`` cells a side.

    ``cells`` is an (n, dims) array of integers below ``2**bits``; ``bits * dims``
    must not exceed 62. Cells next to each other on the curve are next to each
    other in the grid. The rotations and reflections of the curve are undone one
    bit plane at a time, for all points together, and the remaining Gray code is
    read off as one integer.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    if bits * dims > 62:
        raise ValueError("bits * dims must not exceed 62")
    for plane in range(bits - 1, 0, -1):
        high, low = np.int64(1 << plane), np.int64((1 << plane) - 1)
        for d in range(dims):
            reflect = (x[d] & high) != 0
            swap = np.where(reflect, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(reflect, low, swap)
            if d:
                x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for plane in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << plane), (1 << plane) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for plane in range(bits - 1, -1, -1):
        for d in range(dims):
            key = (key << 1) | ((x[d] >> plane) & 1)
    return key
