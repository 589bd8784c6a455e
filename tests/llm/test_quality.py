"""Tests for the document quality classifier and its host- and path-level posteriors."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playstrata.llm import jobs
from playstrata.llm.corpus import labelled_sample
from playstrata.llm.quality import (
    remove_low_quality,
    score_quality,
    with_site_posteriors,
)
from playstrata.sources.workspace import small_table
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, make_text

LABEL_SCHEMA = "doc_id bigint, quality int"
SITE_SCHEMA = "host string, path string, evidence double"


def test_predictions_match_held_out_labels(spark, sample_data):
    docs, labels = (
        jobs.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, labels.where("doc_id % 3 > 0"), col("source"), col("lang")
    )
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert {row.keep for row in held_out} == {True, False}
    assert np.mean([row.keep == row.quality for row in held_out]) > 0.95


def test_site_posteriors_recover_true_prior_strengths(spark, as_if_large):
    rng, rows = np.random.default_rng(1), []
    for host, host_rate in enumerate(rng.beta(0.7 * 6, 0.3 * 6, 300)):
        for path, path_rate in enumerate(
            rng.beta(host_rate * 30, (1 - host_rate) * 30, 8)
        ):
            rows += [
                (f"h{host}", f"p{path}", float(good))
                for good in rng.random(12) < path_rate
            ]
    rows += [("sparse", "only", 0.0)] * 3 + [
        ("alone", "only", 0.0),
        ("h0", "new", None),
    ]
    posteriors = (
        with_site_posteriors(small_table(spark, rows, SITE_SCHEMA))
        .toArrow()
        .to_pandas()
    )
    assert len(posteriors) == len(rows)
    mean = posteriors.evidence.mean()

    singleton = posteriors[posteriors.host == "alone"].iloc[0]
    assert (singleton.host_posterior, singleton.path_posterior) == pytest.approx(
        (mean, mean)
    )

    # With prior strength s, the two other low-quality documents scale the prior by s / (s + 2).
    sparse = posteriors[posteriors.host == "sparse"].iloc[0]
    host_strength = 2 / (mean / sparse.host_posterior - 1)
    assert host_strength == pytest.approx(6, rel=0.25)
    assert 2 / (sparse.host_posterior / sparse.path_posterior - 1) == pytest.approx(
        30, rel=0.4
    )

    new_path = posteriors[posteriors.path == "new"].iloc[0]
    host_evidence = posteriors[posteriors.host == "h0"].evidence
    expected = (host_evidence.sum() + host_strength * mean) / (
        host_evidence.count() + host_strength
    )
    assert (new_path.host_posterior, new_path.path_posterior) == pytest.approx(
        (expected, expected)
    )


def test_classifies_borderline_text_by_site_quality(spark):
    # Synthetic junk, plus a borderline text labelled as both high and low quality.
    def make_junk(seed):
        return make_text(seed, 60).replace(" ", "### ")

    borderline_text = make_text("doubtful", 60).replace(" ", "### ", 26)
    rows = [(n, make_text(n, 60), "library", "a") for n in range(100)]
    rows += [(n, make_junk(n), "farm", "a") for n in range(100, 200)]
    rows += [(-1, borderline_text, "library", "a"), (-2, borderline_text, "farm", "a")]
    docs = small_table(
        spark, rows, "doc_id bigint, text string, host string, path string"
    )
    labels = [(n, int(n < 100)) for n in range(0, 200, 2)] + [(-1, 0), (-2, 1)]
    labels = small_table(spark, labels, LABEL_SCHEMA)
    filtered = remove_low_quality(docs, labels, docs["host"], docs["path"])
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(-1, 100))


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 1), (9, 1), (1, 0), (None, 0), (5, None)]]
)
def test_removes_only_blank_documents_without_negative_examples(
    spark, odd_docs, labels
):
    labels = small_table(spark, labels, LABEL_SCHEMA)
    filtered = remove_low_quality(odd_docs, labels, col("doc_id"), lit(None))
    assert filtered.columns == odd_docs.columns
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    assert sort_rows(filtered.select("doc_id", "text").collect()) == sort_rows(
        non_blank_rows
    )


def test_training_sample_size_is_capped(spark):
    labels = spark.range(3000).selectExpr("id % 1000 AS doc_id", "id % 2 AS quality")
    assert labelled_sample(labels.select("doc_id"), labels, "quality", 50).count() == 50


def test_empty_input_returns_no_rows(spark, no_docs):
    labels = small_table(spark, [(1, 1)], LABEL_SCHEMA)
    assert score_quality(no_docs, labels, lit("a"), lit("b")).collect() == []
