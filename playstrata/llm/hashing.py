"""Hashing of words and of arrays of numbers, for use inside tasks."""

from collections.abc import Iterable

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one, so that each output bit depends on all input bits."""
    values = values + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    return mix64(first * GOLDEN_RATIO + second)
