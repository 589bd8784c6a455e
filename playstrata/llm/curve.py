"""Hilbert curve sort keys that place documents with similar tokens close together."""

import numpy as np

from playstrata.llm.hashing import mix64

HASH_BUCKETS = 4096
KEY_BITS = 63

# The slope at which the logistic function best approximates the standard normal CDF.
LOGISTIC_SLOPE = 1.702


class Projection:
    """Embeds a document's token ids using feature hashing followed by a random projection."""

    def __init__(self, max_token_id: int, dimensions: int, seed: int):
        ids = np.arange(max_token_id + 1, dtype=np.uint64)
        self._bucket = (mix64(ids) % HASH_BUCKETS).astype(np.int16)
        self._directions = np.random.default_rng(seed).normal(
            size=(dimensions, HASH_BUCKETS)
        )

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        # Square roots of the frequencies downweight common tokens and give a unit L2 norm.
        frequencies = np.bincount(self._bucket[ids], minlength=HASH_BUCKETS) / len(ids)
        return self._directions @ np.sqrt(frequencies)


def projections_to_hilbert_keys(projections: np.ndarray) -> np.ndarray:
    """Quantize each row to the finest grid that fits in ``KEY_BITS`` and return its Hilbert key."""
    bits = min(KEY_BITS // projections.shape[1], 32)
    # A unit vector's projections are standard normal, so the CDF spreads them evenly over the grid.
    cdf_values = 1 / (1 + np.exp(-LOGISTIC_SLOPE * projections))
    return hilbert_keys(
        np.minimum(cdf_values * 2**bits, 2**bits - 1).astype(np.int64), bits
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit grid coordinates.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.copy()
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            bit = (axis >> level) & 1
            # The bits read so far are a Gray code of the key.
            keys = (keys << 1) | ((keys & 1) ^ bit)
            # Reflect or rotate the lower bits to match the orientation of the current sub-cube.
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(bit, low_bits_mask, swap_mask)
    return keys
