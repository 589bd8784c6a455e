"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on text features estimates the probability that each document is high quality.
These probabilities are aggregated by path, by host and over the corpus. Each host's quality rate is
shrunk toward the corpus mean, and each path's toward its host's, using Beta priors whose strengths
are estimated from the between-site variance. A site with few documents therefore stays close to its
parent level, while a large site is dominated by its own data. The path posterior is then used as
the prior for each document and updated with that document's classifier output.
"""

import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playstrata.llm.corpus import (
    document_key,
    labelled_sample,
    null_to_empty,
    anti_join_by_key,
)
from playstrata.operators.joins import join_lookup
from playstrata.sources.workspace import stage

QUALITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 100_000

# Character classes used for ratio features: uppercase, digits, punctuation and other symbols.
CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
]

# Smoothing terms added to ratio denominators to avoid extreme feature values for short texts.
EXTRA_WORDS, EXTRA_BYTES = 4, 24

L2_PENALTY = 1.0
NEWTON_STEPS = 25

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = 2.0, 1e6

# Priors are clipped this far from 0 and 1 so that a document's own evidence can override them.
PRIOR_MARGIN = 1e-3


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on ``extract_text_features``, with its training set's positive rate."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    good_share: float = 0.5

    def log_odds(self, features: Column) -> Column:
        terms = (weight * features[i] for i, weight in enumerate(self.weights))
        return when(features.isNotNull(), sum(terms, lit(self.intercept)))


def extract_text_features(text: Column) -> Column:
    """Return a language-agnostic feature vector, or null if the text has no words."""

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_features(text.as_py()) for text in texts],
            pa.list_(pa.float32()),
        )

    return features_udf(null_to_empty(text).cast("binary"))


def fit_classifier(training_df: DataFrame) -> QualityClassifier:
    """Fit ``label`` on ``traits`` using Newton's method. The input must be a bounded sample."""
    table = training_df.select("doc_id", "traits", "label").toArrow().sort_by("doc_id")
    if not len(table):
        return QualityClassifier()
    labels = table["label"].to_numpy()
    features = (
        table["traits"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 1e-3
    design = np.column_stack([np.ones(len(table)), (features - mean) / scale])
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    base_log_odds = np.log(positive_rate / (1 - positive_rate))

    coefs = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh((base_log_odds + design @ coefs) / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + L2_PENALTY * np.eye(
            len(coefs)
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + L2_PENALTY * coefs
        )
    weights = coefs[1:] / scale
    intercept = base_log_odds + coefs[0] - weights @ mean
    return QualityClassifier(
        tuple(weights.tolist()), float(intercept), float(positive_rate)
    )


def with_site_posteriors(df: DataFrame) -> DataFrame:
    """Add ``host_posterior`` and ``path_posterior`` from ``host``, ``path`` and ``evidence``.

    ``evidence`` is the probability that the document is high quality, or null if unknown. Each
    posterior is a leave-one-out estimate of the quality rate at that level, so a document's own
    evidence is not counted twice. The input should be staged.
    """
    evidence = col("evidence")
    df = df.withColumn("site", struct("host", "path"))
    sums = (
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.sum("squares").alias("squares"),
    )
    path_stats = df.groupBy("site").agg(
        F.count("*").alias("rows"),
        F.count(evidence).alias("n"),
        zeroifnull(F.sum(evidence)).alias("good"),
        zeroifnull(F.sum(evidence * evidence)).alias("squares"),
    )
    path_stats = stage(path_stats.withColumn("host", col("site.host")))
    host_stats = stage(
        path_stats.groupBy("host").agg(F.count("*").alias("paths"), *sums)
    )
    n, total, sum_squares = host_stats.agg(*sums).first()
    mean = total / n if n else 0.5
    variance = sum_squares / n - mean**2 if n else 0.0

    host_lookup = host_stats.selectExpr(
        "host", "paths", "n AS host_n", "good AS host_good"
    )
    site_stats = stage(
        join_lookup(path_stats, host_lookup, "host", "paths").drop("host", "squares")
    )
    host_strength = _prior_strength(
        host_stats, lit(n or 0), lit(total or 0.0), variance
    )
    within_host_var = variance * host_strength / (host_strength + 1)
    path_strength = _prior_strength(
        site_stats, col("host_n"), col("host_good"), within_host_var
    )

    def posterior_mean(
        n_col: str, sum_col: str, prior: Column | float, strength: float
    ) -> Column:
        other_count = col(n_col) - evidence.isNotNull().cast("int")
        return (col(sum_col) - zeroifnull(evidence) + strength * prior) / (
            other_count + strength
        )

    host_posterior = posterior_mean("host_n", "host_good", mean, host_strength)
    return join_lookup(df, site_stats, "site", "rows").select(
        *df.drop("site").columns,
        host_posterior.alias("host_posterior"),
        posterior_mean("n", "good", host_posterior, path_strength).alias(
            "path_posterior"
        ),
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``score`` (posterior probability of high quality) and a ``keep`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for high, 0 for low). The classifier is trained on
    at most ``max_training_rows`` labelled rows; site statistics cover all documents. ``host`` and
    ``path`` identify a document's site, e.g. a URL's host and first path segment. The output also
    has ``doc_id``, the classifier's ``evidence``, both site posteriors and the document ``key``.

    Null or blank texts score 0 and do not affect site posteriors. A null host or path is treated as
    an empty string. Texts are never truncated. The threshold is inclusive, and with no labels every
    non-blank text scores 0.5. Duplicate rows are each counted and returned. Other columns are
    ignored, and empty input returns no rows.
    """
    features_df = docs.select(
        document_key(),
        null_to_empty(host.cast("string")).alias("host"),
        null_to_empty(path.cast("string")).alias("path"),
        extract_text_features(docs["text"]).alias("traits"),
    )
    features_df = stage(features_df)
    examples = features_df.select("key.doc_id", "traits").dropna()
    classifier = fit_classifier(
        labelled_sample(examples, labels, "quality", max_training_rows)
    )

    logits_df = features_df.withColumn(
        "log_odds", classifier.log_odds(col("traits"))
    ).drop("traits")
    posteriors_df = with_site_posteriors(
        logits_df.withColumn("evidence", _logistic(col("log_odds")))
    )
    prior_shift = _logit(col("path_posterior")) - _logit(lit(classifier.good_share))
    score = zeroifnull(_logistic(col("log_odds") + prior_shift))
    return posteriors_df.select(
        "key.doc_id",
        (score >= threshold).alias("keep"),
        score.alias("score"),
        "evidence",
        "host_posterior",
        "path_posterior",
        "key",
    )


def remove_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to the documents that ``score_quality`` keeps, preserving all columns."""
    return anti_join_by_key(
        docs, score_quality(docs, labels, host, path, threshold).filter("NOT keep")
    )


def _compute_text_features(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in text.splitlines() if line.strip()]
    char_counts = [
        len(text) - len(text.translate(None, c.encode())) for c in CHARACTER_CLASSES
    ]
    word_anomaly_counts = [
        sum(map(operator.eq, words, words[1:])),
        len(words) - 1 - len(set(zip(words, words[1:]))),
        operator.countOf(map(len, words), 1),
    ]
    return [
        *(count / (len(text) + EXTRA_BYTES) for count in char_counts),
        *(count / (len(words) + EXTRA_WORDS) for count in word_anomaly_counts),
        1 - len(set(lines)) / len(lines),
        np.log((len(text) + EXTRA_BYTES) / (len(words) + EXTRA_WORDS)),
        np.log(len(words)),
    ]


def _prior_strength(
    group_stats: DataFrame, parent_n: Column, parent_sum: Column, variance: float
) -> float:
    """Estimate the parent level's prior strength, in documents, by the method of moments.

    Under a Beta prior of strength ``s``, the intraclass correlation is ``1 / (s + 1)``. It is
    estimated from the variance of the group means in excess of sampling variance.
    """
    n = col("n")
    between_ss = n * F.pow(col("good") / n - try_divide(parent_sum, parent_n), 2)
    dof = 1 - try_divide(n, parent_n)
    excess, max_excess = (
        group_stats.filter(n > 0)
        .agg(F.sum(between_ss - variance * dof), F.sum(variance * dof * (n - 1)))
        .first()
    )
    if not max_excess or min(excess, max_excess) <= 0:
        return PRIOR_STRENGTH_RANGE[1]
    return float(np.clip(max_excess / excess - 1, *PRIOR_STRENGTH_RANGE))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(prob: Column) -> Column:
    prob = least(greatest(prob, lit(PRIOR_MARGIN)), lit(1 - PRIOR_MARGIN))
    return log(prob / (1 - prob))
