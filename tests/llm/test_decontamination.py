"""Tests for benchmark decontamination, checked against a brute-force containment search."""

import pytest
import regex
from pyspark.sql.functions import col

from playstrata.llm import jobs
from playstrata.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    size_partition_bounds,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_text,
    with_clashing_columns,
)

MATCH_COLUMNS = "doc_id", "item_id", "shared_shingles", "item_shingles"


def shingle_set(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def brute_force(docs, items, threshold=0.8):
    docs, items = (
        [(key, shingle_set(text)) for key, text in set(rows)] for rows in (docs, items)
    )
    return sort_rows(
        (doc_id, item_id, len(item & doc), len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item and len(item & doc) / len(item) >= threshold
    )


def make_benchmark(spark, rows):
    return make_corpus(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force_across_item_and_document_sizes(
    spark, as_if_large, threshold
):
    items = [
        (size, make_text(("item", size), size))
        for size in (5, 6, 9, 14, 19, 40, 64, 300)
    ]
    docs = []
    for _, item in items:
        words = item.split()
        threshold_length = round((len(words) - 4) * threshold) + 4
        excerpts = [item, ",\n".join(words).upper()]
        excerpts += [
            " ".join(words[:end]) for end in (threshold_length, threshold_length - 1)
        ]
        for excerpt in excerpts:
            for padding_words in (0, 20, 1500):
                prefix, suffix = (
                    make_text((side, len(docs)), padding_words) for side in "ab"
                )
                docs.append((len(docs), f"{prefix} {excerpt} {suffix}"))
    matches = find_contamination(
        make_corpus(spark, docs), make_benchmark(spark, items), threshold
    )
    expected = brute_force(docs, items, threshold)
    assert len(docs) / 2 < len(expected) < len(docs)
    assert sort_rows(matches.select(*MATCH_COLUMNS).collect()) == expected


def test_edge_cases_match_brute_force(spark, odd_docs):
    items = [*EDGE_CASE_ROWS, (50, " ".join(dict(EDGE_CASE_ROWS)[11].split()[-20:]))]
    benchmark = with_clashing_columns(make_corpus(spark, items)).withColumn(
        "item_id", col("doc_id")
    )
    matches = find_contamination(odd_docs, benchmark)
    assert sort_rows(matches.select(*MATCH_COLUMNS).collect()) == brute_force(
        EDGE_CASE_ROWS, items
    )


def test_finds_all_items_of_large_benchmark_in_single_document(spark):
    items = [(n, make_text(n, 20)) for n in range(10_000)]
    docs = make_corpus(spark, [(1, "\n".join(text for _, text in items))])
    assert find_contamination(docs, make_benchmark(spark, items)).count() == len(items)


def test_removes_only_contaminated_rows(spark, odd_docs):
    leaked_texts = [make_text("no id", 30), make_text("second of one id", 30)]
    clean_docs = remove_contaminated(
        odd_docs, make_benchmark(spark, enumerate(leaked_texts))
    )
    assert clean_docs.columns == odd_docs.columns
    expected = [row for row in odd_docs.collect() if row.text not in leaked_texts]
    assert sort_rows(clean_docs.collect()) == sort_rows(expected)


def test_text_is_not_shuffled_when_candidates_are_too_large_to_broadcast(
    spark, sample_data, as_if_large, capsys
):
    jobs.benchmark_leaks(spark, sample_data).explain("formatted")
    shuffle_inputs = regex.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_partition_bounds_are_tight_and_cover_all_sizes(spark):
    bounds = (
        spark.range(1, 3000).select("id", *size_partition_bounds(col("id"))).collect()
    )
    assert all(lower <= size <= upper < 1.25 * lower for size, lower, upper in bounds)
    assert len({row[1:] for row in bounds}) < 45


def test_sample_corpus_matches_brute_force(spark, sample_data):
    docs = (
        jobs.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force(
        docs, jobs.read_table(spark, sample_data, "benchmark").collect()
    )
    assert expected
    assert (
        sort_rows(
            jobs.benchmark_leaks(spark, sample_data).select(*MATCH_COLUMNS).collect()
        )
        == expected
    )


def test_empty_inputs_return_no_rows(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark(spark, EDGE_CASE_ROWS)).collect()
        == []
    )
    assert find_contamination(odd_docs, make_benchmark(spark, [])).collect() == []
