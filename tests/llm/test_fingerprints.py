"""Tests for Order MinHash fingerprints and their sensitivity to edits and reordering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from playstrata.llm.fingerprints import OrderMinHash
from playstrata.llm.hashing import hash_pairs, mix64
from playstrata.sources.workspace import small_table
from tests.helpers import physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, make_text


def brute_force(method, text):
    """Compute a reference fingerprint by ranking all (k-mer, occurrence) pairs for each slot."""
    kmers = method.kmers(text or "")
    counts = Counter()
    indexed_kmers = []
    for kmer in kmers.tolist():
        indexed_kmers.append(kmer | counts[kmer])
        counts[kmer] += 1
    hashes = (mix64(np.array(indexed_kmers, np.uint64)) >> 32).astype(np.int64)
    fingerprint = b""
    for slot in range(method.slots):
        ranking = ((hashes - slot * 2**32 // method.slots) % 2**32).argsort(
            kind="stable"
        )
        slot_hash = np.array([slot], np.uint64)
        for position in sorted(ranking[: method.tuple_size]):
            slot_hash = hash_pairs(slot_hash, kmers[position])
        fingerprint += (int(slot_hash[0]) >> 32).to_bytes(4, "big")
    return fingerprint


def compute_similarities(spark, method, pairs):
    texts = small_table(spark, pairs, "a string, b string")
    fingerprints = texts.select(
        *(method.fingerprint(col(side)).alias(side) for side in "ab")
    )
    return [
        value
        for (value,) in fingerprints.select(
            method.likeness(col("a"), col("b"))
        ).collect()
    ]


@pytest.mark.parametrize("method", [OrderMinHash(), OrderMinHash(2, 3, 5)])
def test_edge_cases_match_brute_force(odd_docs, method):
    fingerprints = odd_docs.select("doc_id", method.fingerprint(col("text")))
    expected = [(doc_id, brute_force(method, text)) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_rows(fingerprints.collect()) == sort_rows(expected)
    assert "Exchange" not in physical_plan(fingerprints)


def test_kmers_use_unicode_code_points():
    kmers = OrderMinHash(kmer_length=2).kmers("a\U0001f600a\U0001f600b").tolist()
    assert [kmers.index(kmer) for kmer in kmers] == [0, 1, 0, 3]


def test_similarity_decreases_with_more_edits(spark):
    text = make_text("original", 2000)
    edited = [
        "".join(c if n % gap else "#" for n, c in enumerate(text))
        for gap in (400, 60, 20)
    ]
    others = [text, *edited, make_text("other", 2000)]
    scores = compute_similarities(
        spark, OrderMinHash(slots=512), [(text, other) for other in others]
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.85 and scores[-1] < 0.05


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    first = make_text("first", 2000)
    second = make_text("second", 2000).upper()
    pairs = [(first + second, second + first), (first, first * 2)]
    unordered_scores = compute_similarities(
        spark, OrderMinHash(tuple_size=1, slots=1024), pairs
    )
    assert unordered_scores == pytest.approx([1, 0.5], abs=0.06)
    # Two selected k-mers keep their relative order only if they are in the same half of the text.
    assert compute_similarities(spark, OrderMinHash(slots=1024), pairs)[
        0
    ] == pytest.approx(0.5, abs=0.06)


def test_null_matches_empty_string_and_empty_input_returns_no_rows(spark, no_docs):
    assert compute_similarities(
        spark, OrderMinHash(), [(None, ""), ("", "\x00"), ("ab", "ba")]
    ) == [1, 0, 0]
    assert no_docs.select(OrderMinHash().fingerprint(col("text"))).collect() == []
