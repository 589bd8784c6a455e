"""Order MinHash: text fingerprints whose similarity tracks edit distance.

Each k-mer in a text is tagged with its occurrence number, which makes duplicates distinct. Each
fingerprint slot ranks the tagged k-mers under its own random permutation, selects the lowest few,
restores their text order and hashes the resulting tuple. Two texts match in a slot only if they
share the selected k-mers *and* have them in the same order. Unlike with plain MinHash, reordering
passages therefore lowers the similarity (Marçais et al., "Locality-sensitive hashing for the
edit distance", 2019).

The permutations come from a single hash function, read from evenly spaced offsets on the hash
ring, so one sort covers all slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, size, substring

from playstrata.llm.corpus import null_to_empty
from playstrata.llm.hashing import GOLDEN_RATIO, hash_pairs, mix64

SLOT_TYPE = np.dtype(">u4")

# Each 64-bit entry packs a hash into the high 32 bits and a position or count into the low 32.
LOW_32_BITS_MASK = np.uint64(2**32 - 1)
HIGH_32_BITS_MASK = ~LOW_32_BITS_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``slots`` hashes, each over ``tuple_size`` k-mers.

    ``kmer_length`` is measured in Unicode code points.
    """

    kmer_length: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self):
        if min(self.kmer_length, self.tuple_size, self.slots) < 1:
            raise ValueError("all sizes of a fingerprint must be positive")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, four bytes per slot, without a shuffle.

        Identical texts have identical fingerprints, and null is treated as empty. A text shorter
        than ``kmer_length``, including the empty string, forms a single k-mer. Hash ties are broken
        by earliest position in the text.
        """

        @arrow_udf("binary")
        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array([self._sign(text.as_py()) for text in texts], pa.binary())

        return order_minhash(null_to_empty(text))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching slots (0 to 1)."""
        width = SLOT_TYPE.itemsize
        slot_starts = sequence(lit(1), lit(self.slots * width), lit(width))
        matching_slots = F.filter(
            slot_starts,
            lambda pos: substring(left, pos, width) == substring(right, pos, width),
        )
        return size(matching_slots) / self.slots

    def kmers(self, text: str) -> np.ndarray:
        """Return the k-mer hashes in text order, each in the high 32 bits of a 64-bit entry."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        length = min(self.kmer_length, len(code_points))
        hashes = np.full(len(code_points) - length + 1, length, np.uint64)
        for offset in range(length):
            hashes *= GOLDEN_RATIO
            hashes += code_points[offset : offset + len(hashes)]
        return mix64(hashes) & HIGH_32_BITS_MASK

    def _sign(self, text: str) -> bytes:
        kmers = self.kmers(text)
        indices = np.arange(len(kmers), dtype=np.uint32)
        # After sorting by k-mer and position, an entry's index in its run is its occurrence number.
        entries = np.sort(kmers | indices)
        run_starts = np.append(
            np.uint32(0), indices[1:] * (entries[1:] ^ entries[:-1] > LOW_32_BITS_MASK)
        )
        tagged_kmers = (entries & HIGH_32_BITS_MASK) | (
            indices - np.maximum.accumulate(run_starts)
        )
        hash_ring = np.sort(
            (mix64(tagged_kmers) & HIGH_32_BITS_MASK) | (entries & LOW_32_BITS_MASK)
        )

        slot_offsets = (
            np.arange(self.slots, dtype=np.uint64) * 2**32 // self.slots
        ) << 32
        ring_indices = hash_ring.searchsorted(slot_offsets)[:, None] + np.arange(
            min(self.tuple_size, len(kmers))
        )
        positions = np.sort(
            hash_ring.take(ring_indices, mode="wrap") & LOW_32_BITS_MASK, axis=1
        )
        hashes = np.arange(self.slots, dtype=np.uint64)
        for selected_kmers in kmers[positions.T]:
            hashes = hash_pairs(hashes, selected_kmers)
        return (hashes >> 32).astype(SLOT_TYPE).tobytes()
