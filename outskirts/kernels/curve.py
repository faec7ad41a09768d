"""Z-order keys for a square centered on the origin, and containment checks for Z-ordered chunks of points."""

from __future__ import annotations

import numpy as np

from outskirts.kernels.distances import Coordinates

# Number of quantization steps between the origin and the largest coordinate.
QUANTIZATION_STEPS = 2**30 - 1

# Shifts and masks that spread the low 32 bits of an integer over alternating bit positions.
BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def z_order_keys(points: Coordinates, magnitude: float) -> np.ndarray:
    """Return each point's Z-order key, clipping coordinates to [-`magnitude`, `magnitude`]."""
    bits = np.floor(
        (np.clip(points, -magnitude, magnitude) / magnitude + 1) * QUANTIZATION_STEPS
    ).astype(np.int64)
    for shift, mask in BIT_INTERLEAVE_MASKS.items():
        bits = (bits | bits << shift) & mask
    return bits[0] << 1 | bits[1]


def is_neighborhood_contained(
    chunk: Coordinates, radii: np.ndarray, magnitude: float
) -> np.ndarray:
    """Return a mask of the points whose neighbors within their radius are guaranteed to be in `chunk`.

    A chunk is a contiguous range of rows from a table sorted by Z-order key and `x`. The key is non-decreasing in
    each coordinate, so every point in a square sorts between its lower-left and upper-right corners.
    """
    x, y = chunk
    first_key, last_key = z_order_keys((x[[0, -1]], y[[0, -1]]), magnitude)
    min_keys, max_keys = (
        z_order_keys((x + offset, y + offset), magnitude) for offset in (-radii, radii)
    )
    after_first = (min_keys > first_key) | (
        (min_keys == first_key) & (x - radii > x[0])
    )
    before_last = (max_keys < last_key) | ((max_keys == last_key) & (x + radii < x[-1]))
    return after_first & before_last
