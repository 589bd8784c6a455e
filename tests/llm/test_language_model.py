"""Tests for the distributed n-gram automaton, checked against the smoothing formula."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playstrata.llm import jobs
from playstrata.llm.automaton import ROOT_STATE, Automaton, Block, Smoothing
from playstrata.llm.language_model import score_texts
from tests.helpers import assert_same_rows, counting_rows_read
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_text

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


def tokenize_with_boundaries(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return (None, *re.findall(r"[^\x20\x09-\x0D]+", lowered), None)


def brute_force(rows, is_train, order=3, smoothing=Smoothing()):
    def extract_ngrams(text):
        tokens = tokenize_with_boundaries(text)
        return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]

    train_ngrams = (
        ngram
        for doc_id, text in rows
        if is_train(doc_id)
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[offset:] for ngram in train_ngrams for offset in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (total + 0.1 * (len(unigram_counts) + 1))
        context_count = counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        weight = smoothing.novelty * context_count**smoothing.growth
        return (
            (counts[ngram] + weight * backoff_prob) / (context_count + weight)
            if context_count
            else backoff_prob
        )

    for doc_id, text in rows:
        ngrams = extract_ngrams(text)
        n_known = sum(ngram[-1:] in counts for ngram in ngrams)
        base_score = sum(math.log10(probability(ngram[-1:])) for ngram in ngrams)
        yield doc_id, len(ngrams), n_known, total, base_score, sum(
            math.log10(probability(ngram)) for ngram in ngrams
        )


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 3000), (2, 10**6), (3, 500), (5, 3000)]
)
def test_scores_match_brute_force_across_orders_and_block_sizes(
    spark, order, block_bytes
):
    rows = [
        (n, f"{make_text(n % 7, 12)} {make_text(n, n * 9 % 400)}") for n in range(60)
    ]
    rows += [(n, "") for n in range(60, 70)]
    docs = make_corpus(spark, rows)
    scores = score_texts(docs, col("doc_id") % 4 > 0, order, block_bytes=block_bytes)
    expected = brute_force(rows, lambda doc_id: doc_id % 4, order)
    assert_same_rows(scores.select(*SCORE_COLUMNS).collect(), expected)


def test_edge_cases_match_brute_force(odd_docs):
    scores = score_texts(odd_docs, col("doc_id") != 8, block_bytes=4000)
    expected = brute_force(EDGE_CASE_ROWS, lambda doc_id: doc_id not in (8, None))
    assert_same_rows(scores.select(*SCORE_COLUMNS).collect(), expected)


def test_probabilities_sum_to_one_in_every_state():
    texts = [b"a b a b c", b"a b", b"", b"c a unknown b"]
    block = Block(texts, np.array([True, True, True, False]), order=3)
    counts = [ngrams.count for ngrams in block.ngrams]
    automaton = Automaton(block, counts, 10, 4, Smoothing())
    state = np.array([ROOT_STATE])
    tokens = np.arange(5)
    for token in block.tokens:
        assert (
            10 ** automaton.advance(state.repeat(5), tokens)
        ).sum() == pytest.approx(1)
        automaton.advance(state, np.array([token]))


def test_score_is_sensitive_to_word_order(spark):
    rows = [(n, f"the cat sat on the mat {make_text(n, 3)}") for n in range(50)]
    rows += [(-1, "the cat sat on the mat"), (-2, "mat the on sat cat the")]
    scores = score_texts(make_corpus(spark, rows), col("doc_id") >= 0)
    scrambled, fluent = sorted(scores.filter("NOT trained").collect())
    assert scrambled.base_score == pytest.approx(fluent.base_score)
    assert scrambled.score < fluent.base_score < fluent.score


def test_scores_sample_corpus_with_single_text_shuffle(spark, sample_data, tmp_path):
    docs = (
        jobs.read_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scores = jobs.language_model_scores(spark, sample_data)
    with counting_rows_read(spark, tmp_path / "events") as rows_read:
        rows = scores.collect()
    bucket_by_id = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 for doc_id, _ in docs}
    actual = [[row[name] for name in SCORE_COLUMNS] for row in rows]
    assert_same_rows(actual, brute_force(docs, bucket_by_id.get))
    assert all(row.held_out == (bucket_by_id[row.doc_id] == 0) for row in rows)
    assert rows_read() == len(docs)


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    untrained = score_texts(make_corpus(spark, [(1, "a b"), (2, None)]), lit(False))
    assert sorted(untrained.select(*SCORE_COLUMNS).collect()) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]
    assert score_texts(no_docs, lit(True)).collect() == []
