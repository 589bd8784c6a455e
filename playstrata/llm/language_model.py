"""Score texts with an n-gram backoff automaton trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never collected on a single node:

1. Documents are hash-partitioned into blocks of about ``block_bytes``. Each block counts its
   distinct n-grams and sends them to the shards that own their hashes. A shard receives each
   n-gram at most once per block, regardless of its frequency.
2. Each shard sums the counts and responds to every block with the corpus-wide totals.
3. Each block builds the states and arcs reachable from its texts and scores them in one pass.

Tokens are identified by 64-bit hashes. Longer n-grams use ``TAG_BITS`` bits in addition to the
shard prefix, so at any corpus size about one in 60,000 collides and shares its count with another.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pmod, xxhash64

from playstrata.llm.automaton import Automaton, Block, Ngrams, Smoothing
from playstrata.llm.corpus import null_to_empty

ORDER = 3
BLOCK_BYTES = 4 << 20
TAG_BITS = 36

REQUEST_SCHEMA = "block bigint, length bigint, shard bigint, counts binary, tags binary"
RESPONSE_SCHEMA = "block bigint, length bigint, shard bigint, counts binary"
TOTAL_SCHEMA = "tokens bigint, distinct_tokens bigint"
SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    train_on: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, then score every row.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end
    token. ``score`` is the text's log10 probability, and ``base_score`` is its score under the root
    (unigram) state alone. ``n_known`` of its ``n_tokens`` occur among the ``train_tokens``. The
    output also includes ``doc_id``, a ``trained`` flag for training rows, and ``perplexity``. To
    train on one corpus and score another, pass their union.

    Each task needs about 50 times ``block_bytes`` of memory. Larger blocks produce fewer, larger
    messages, which is more efficient on terabyte-scale corpora.

    A null or empty text yields only the end token, and texts are never truncated. A null
    ``train_on`` is treated as false; with no training rows, all scores are 0. Null ids pass
    through. Duplicate rows are each counted and returned. Other columns are ignored, and empty
    input returns no rows.
    """
    if order < 1 or min(smoothing.pseudo_count, smoothing.novelty) <= 0:
        raise ValueError("the order, the pseudo-count and the novelty must be positive")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(train_on, lit(False)).alias("trained"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0]
    block_count = math.ceil((total_bytes or 1) / block_bytes)
    shard_bits = block_count.bit_length() - 1

    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_count_requests(rows, order, shard_bits)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(rows, responses, order, smoothing)

    # Both groupings are used twice in the same plan, but exchange reuse shuffles each only once.
    block_id = pmod(xxhash64("doc_id", "text"), lit(block_count))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    shards = blocks.applyInArrow(build_requests, REQUEST_SCHEMA).groupBy(
        "length", "shard"
    )
    totals = shards.applyInArrow(_token_totals, TOTAL_SCHEMA)
    totals = totals.agg(array(F.sum("tokens"), F.sum("distinct_tokens")))
    responses = shards.applyInArrow(_build_count_responses, RESPONSE_SCHEMA).withColumn(
        "totals", totals.scalar()
    )
    scores = blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _build_block(rows: pa.Table, order: int) -> Block:
    return Block(
        (text.as_py() for text in rows["text"]), rows["trained"].to_numpy(), order
    )


def _build_count_requests(rows: pa.Table, order: int, shard_bits: int) -> pa.Table:
    """Build one request per n-gram length and shard, with the n-grams sorted by hash."""
    requests = []
    for length, ngrams in enumerate(_build_block(rows, order).ngrams, start=1):
        sort_indices = ngrams.hash.argsort()
        hashes = ngrams.hash[sort_indices]
        counts = ngrams.count[sort_indices]
        tags = hashes if length == 1 else hashes >> max(64 - shard_bits - TAG_BITS, 0)
        shards, shard_starts = np.unique(hashes >> (64 - shard_bits), return_index=True)
        for shard, (start, end) in zip(
            shards.tolist(), pairwise([*shard_starts, len(hashes)])
        ):
            deltas = np.diff(tags[start:end], prepend=np.uint64(0))
            requests.append(
                (
                    length,
                    shard,
                    _compress_byte_planes(counts[start:end]),
                    _compress_byte_planes(deltas),
                )
            )
    table = pa.table(
        list(map(list, zip(*requests))), names=["length", "shard", "counts", "tags"]
    )
    return table.add_column(0, "block", pa.repeat(rows["block"][0], len(table)))


def _decode_requests(requests: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode a shard's requests into per-request tag arrays and one concatenated count array."""
    tags = [_decompress_byte_planes(deltas).cumsum() for deltas in requests["tags"]]
    return tags, np.concatenate(
        [_decompress_byte_planes(counts) for counts in requests["counts"]]
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Build a shard's responses, replacing each block's local counts with corpus-wide counts."""
    tags, counts = _decode_requests(requests)
    _, tag_indices = np.unique_inverse(np.concatenate(tags))
    totals = np.bincount(tag_indices, weights=counts)[tag_indices]
    totals_by_request = np.split(totals, np.cumsum([len(part) for part in tags[:-1]]))
    request_keys = requests.select(["block", "length", "shard"])
    return request_keys.append_column(
        "counts", pa.array([_compress_byte_planes(part) for part in totals_by_request])
    )


def _token_totals(requests: pa.Table) -> pa.Table:
    """Count the total and distinct training tokens in a shard."""
    if requests["length"][0].as_py() > 1:
        return pa.table({"tokens": [0], "distinct_tokens": [0]})
    tags, counts = _decode_requests(requests)
    vocabulary, _ = np.unique_counts(np.concatenate(tags)[counts > 0])
    return pa.table(
        {"tokens": [int(counts.sum())], "distinct_tokens": [len(vocabulary)]}
    )


def _score_block(
    rows: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    block = _build_block(rows, order)
    responses = responses.sort_by("shard")
    counts = [
        _corpus_counts(
            ngrams, responses.filter(responses["length"].to_numpy() == length)
        )
        for length, ngrams in enumerate(block.ngrams, start=1)
    ]
    train_tokens, distinct_tokens = responses["totals"][0].as_py()
    automaton = Automaton(block, counts, train_tokens, distinct_tokens, smoothing)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "trained": rows["trained"],
            "n_tokens": block.lengths,
            "n_known": block.sum_by_text(np.sign(counts[0])[block.tokens]),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": block.sum_by_text(automaton.root_weight[block.tokens]),
            "score": block.sum_by_text(automaton.read(block.tokens)),
        }
    )


def _corpus_counts(ngrams: Ngrams, responses: pa.Table) -> np.ndarray:
    """Align the corpus-wide counts in ``responses`` with ``ngrams``.

    Responses have no tags, so they must be sorted by shard, which puts their counts in hash order.
    """
    counts = np.zeros(len(ngrams.hash), np.int64)
    if len(responses):
        counts[ngrams.hash.argsort()] = np.concatenate(
            list(map(_decompress_byte_planes, responses["counts"]))
        )
    return counts


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, least significant first, omitting unused high bytes."""
    width = max(math.ceil(int(values.max()).bit_length() / 8), 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_byte_planes(packed: pa.BinaryScalar) -> np.ndarray:
    payload = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()
