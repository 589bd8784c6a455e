"""Near-duplicate detection with SimHash and exact, tiled Hamming distance comparison.

Distinct fingerprints are grouped into tiles by popcount, and tile pairs are compared exhaustively
using XOR and bit counts. Fingerprints within Hamming distance ``radius`` have popcounts that differ
by at most ``radius``, so all other tile pairs are pruned.

Popcount pruning alone is still quadratic in corpus size, so tiles are built within buckets of about
``sheet_size`` fingerprints that match under a bit mask. There are ``radius + 1`` disjoint masks,
and near-duplicate fingerprints must match under at least one, so no edge is missed. Bucket size
and tile size do not affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playstrata.llm.components import connected_components
from playstrata.llm.corpus import (
    document_key,
    semi_join_by_key,
    null_to_empty,
    anti_join_by_key,
)
from playstrata.operators.joins import join_lookup
from playstrata.sources.workspace import stage

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42

BUCKET_SIZE = 1 << 14
TILE_SIZE = 1 << 11
COMPARISON_BATCH_ROWS = 64


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of a text's shingle hashes.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle is a run of
    space-joined words hashed with XXH64, and duplicates are counted. A text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(null_to_empty(text).cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    sheet_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be staged and unique on ``fingerprint``. Each tile pair emits fewer edges
    than it has members, regardless of how many of them match.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be 0 to 63 bits")
    tiles = stage(_build_tiles(fingerprints, radius, sheet_size, tile_size))
    # Stage the pairs to drop their partitioning by bucket, which puts a skewed bucket in one task.
    pairs = stage(_tile_pairs(tiles, radius))
    for side in ("left", "right"):
        members = tiles.select(
            col("tile").alias(f"{side}_tile"), col("members").alias(side)
        )
        pairs = pairs.join(members, f"{side}_tile")
    candidates = pairs.select("left", "right").hint("rebalance")
    return candidates.mapInArrow(partial(_compare_tiles, radius), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``key`` is the
    row's document key, and ``first_key`` is the key of its group's canonical document.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Texts are
    never truncated. Duplicate rows are preserved. Rows with a null id are still grouped, and
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprint = simhash(docs["text"], shingle_words).alias("fingerprint")
    hashed_df = stage(docs.select(document_key(), fingerprint))
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct_df = stage(distinct_df)

    roots = connected_components(find_near_duplicate_edges(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    matched_df = stage(distinct_df.join(roots, "fingerprint"))
    canonical_df = matched_df.groupBy("root").agg(
        F.min("first").alias("head"), count("*").alias("members")
    )
    mapping_df = join_lookup(
        matched_df.select("fingerprint", "root"), stage(canonical_df), "root", "members"
    )
    groups = distinct_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint", "rows", coalesce("head", "first")["key"].alias("first_key")
    )
    return join_lookup(hashed_df, stage(groups), "fingerprint", "rows").select(
        "key.doc_id",
        "fingerprint",
        col("first_key.doc_id").alias("component_id"),
        "key",
        "first_key",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``near_duplicate_groups``, with all columns.

    If several rows share that id and text, an arbitrary one is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    is_canonical = col("key") == col("first_key")
    key_counts = groups.groupBy("key", "first_key").count()
    duplicates = stage(key_counts.filter(~is_canonical | (col("count") > 1)))
    canonical_df = semi_join_by_key(
        docs, duplicates.filter(is_canonical)
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_by_key(docs, duplicates).union(canonical_df)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _build_bucket_masks(
    num_fingerprints: int, radius: int, sheet_size: int
) -> list[int]:
    """Build disjoint bit masks just wide enough to give buckets of about ``sheet_size``."""
    stride = 64 // (radius + 1)
    width = min(math.ceil(math.log2(max(num_fingerprints / sheet_size, 1))), stride)
    masks = {(2**width - 1) << (stride * i) for i in range(radius + 1)}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, radius: int, sheet_size: int, tile_size: int
) -> DataFrame:
    """Collect the ``members`` of each ``tile``, keyed by bucket, popcount and salt."""
    masks = lit(_build_bucket_masks(fingerprints.count(), radius, sheet_size)).cast(
        "array<bigint>"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    band = struct(bucket.alias("sheet"), bit_count("fingerprint").alias("ones"))
    banded_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    banded_df = banded_df.select("fingerprint", band.alias("band"))
    band_sizes = (
        banded_df.groupBy("band")
        .count()
        .withColumn("parts", ceil(col("count") / tile_size))
    )
    salt = pmod(xxhash64("fingerprint"), "parts").alias("part")
    return (
        join_lookup(banded_df, stage(band_sizes), "band", "count")
        .groupBy(struct("band.sheet", "band.ones", salt).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique same-bucket tile pairs whose popcounts differ by at most ``radius``."""
    candidate_popcount = explode(
        sequence("tile.ones", col("tile.ones") + radius)
    ).alias("ones")
    left = tiles.select(
        col("tile").alias("left_tile"), "tile.sheet", candidate_popcount
    )
    right = tiles.select(col("tile").alias("right_tile"), "tile.sheet", "tile.ones")
    pairs = left.join(right, ["sheet", "ones"]).select("left_tile", "right_tile")
    return pairs.filter("left_tile <= right_tile")


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles and return an edge from each non-root member to its union-find root."""
    matches = []
    for start in range(0, len(left), COMPARISON_BATCH_ROWS):
        diff_bits = (left[start : start + COMPARISON_BATCH_ROWS, None] ^ right).view(
            np.uint64
        )
        matches.append(
            start * len(right) + np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        )
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    edges = np.stack([rows, len(left) + columns])

    members = np.concatenate([left, right])
    root = np.arange(len(members))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([members, members[root]])[:, members != members[root]]
