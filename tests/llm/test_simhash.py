"""Tests for tiled SimHash near-duplicate detection, checked against an all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from playstrata.llm import jobs
from playstrata.llm.components import connected_components
from playstrata.llm.simhash import (
    near_duplicate_groups,
    find_near_duplicate_edges,
    remove_near_duplicates,
)
from playstrata.sources.workspace import small_table, stage
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, sort_rows, make_text


def compute_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def groups_of(edges):
    groups = {}
    for a, b in edges:
        if b not in groups.setdefault(a, frozenset([a])):
            merged = groups[a] | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return groups


def near_pairs(fingerprints, radius):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def brute_force(rows):
    hashes = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    groups = groups_of(near_pairs([value for _, value in hashes], 3))
    for doc_id, value in hashes:
        ids = [
            n
            for n, other in hashes
            if other in groups.get(value, [value]) and n is not None
        ]
        yield doc_id, value, min(ids, default=None)


def collect_near_links(spark, fingerprints, **options):
    df = stage(small_table(spark, zip(fingerprints), "fingerprint bigint"))
    return find_near_duplicate_edges(df, **options).collect()


@pytest.mark.parametrize(
    "radius, sheet_size, tile_size",
    [(3, 10**6, 2048), (3, 50, 4), (3, 1, 2), (6, 100, 8), (0, 1, 8)],
)
def test_edges_form_same_components_as_brute_force(
    spark, as_if_large, radius, sheet_size, tile_size
):
    rng = random.Random(radius)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value)
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = collect_near_links(
        spark, fingerprints, radius=radius, sheet_size=sheet_size, tile_size=tile_size
    )
    assert groups_of(edges) == groups_of(near_pairs(fingerprints, radius))


def test_edge_count_is_linear_for_dense_cluster(spark):
    fingerprints = [1 << a | 1 << b for a, b in itertools.combinations(range(60), 2)]
    edges = collect_near_links(spark, fingerprints)
    assert len(edges) <= 2 * len(fingerprints)
    assert groups_of(edges)[fingerprints[0]] == set(fingerprints)


def test_connected_components_handles_long_path_star_and_loops(spark, as_if_large):
    edges = [(n, n + 1) for n in range(150)] + [(n, -1) for n in range(1000, 3000)]
    edges += [(500, 501), (501, 500), (600, 600)]
    roots = dict(
        connected_components(small_table(spark, edges, "a bigint, b bigint")).collect()
    )
    components = [
        {n for n in roots if roots[n] == root} for root in set(roots.values())
    ]
    assert sorted(components, key=len) == [
        {500, 501},
        set(range(151)),
        {-1, *range(1000, 3000)},
    ]


def test_groups_and_deduplicates_edge_case_documents(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(brute_force(EDGE_CASE_ROWS))

    deduped = remove_near_duplicates(odd_docs)
    assert deduped.columns == odd_docs.columns
    expected = {
        row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 8) and row != (None, None)
    }
    assert sort_rows(deduped.select("doc_id", "text").collect()) == sort_rows(expected)


def test_keeps_one_of_many_exact_and_near_duplicates(spark, as_if_large):
    text = make_text("copied", 3000)
    rows = [(n, f"{text} {n % 20}") for n in range(5, 200)] + [
        (300, make_text("other", 3000))
    ]
    deduped = remove_near_duplicates(make_corpus(spark, rows))
    assert sorted(row.doc_id for row in deduped.collect()) == [5, 300]


def test_sample_corpus_matches_brute_force(spark, sample_data):
    docs = (
        jobs.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in brute_force(docs)
    ]
    assert sorted(jobs.near_duplicates(spark, sample_data).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
