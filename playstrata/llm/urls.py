"""URL classification using explicit rules, with a trained classifier as the fallback.

The classifier is a logistic regression on hashed character n-grams of the host and the path.
Features, gradients and scores are all built-in Spark expressions, and inference needs no shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    from_json,
    get,
    inline,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from playstrata.llm.corpus import null_to_empty
from playstrata.llm.shingles import bind, shingles
from playstrata.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NGRAM_LENGTHS = 3, 4, 5
BUCKETS = 1 << 15

# Down-weight path features, since paths vary between pages that share the same verdict.
PATH_WEIGHT = 0.5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression with ``BUCKETS`` weights, so its size is independent of the data."""

    weights: Sequence[float]
    intercept: float

    def score(self, url: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def add_term(acc: Column, feature: Column) -> Column:
            return acc + weights[feature["bucket"]] * feature["value"]

        return _logistic(aggregate(url_features(url), lit(self.intercept), add_term))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1)
    return translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def url_features(url: Column) -> Column:
    """Return the ``bucket`` and ``value`` of each distinct host and path n-gram.

    Host and path features are normalized separately, so a long path cannot outweigh the host.
    """
    host, path = url_host(url), url_path(url)
    return concat(
        _hashed_ngram_features("host", host, 1.0),
        _hashed_ngram_features("path", path, PATH_WEIGHT),
    )


def fit_url_classifier(
    labelled_urls: DataFrame,
    steps: int = 20,
    learning_rate: float = 1.5,
    l2: float = 0.01,
) -> UrlClassifier:
    """Train a classifier on ``url`` and boolean ``blocked`` columns using full-batch AdaGrad.

    Weights are stored in a DataFrame of at most ``BUCKETS`` rows, which each step joins to all
    examples and re-aggregates. Unlabelled rows are ignored, and repeated URLs are deduplicated
    into one example with their mean label. With no examples, every URL scores 0.5.
    """
    label = avg(col("blocked").cast("double")).alias("label")
    examples = labelled_urls.groupBy("url").agg(label).dropna(subset="label")
    features = url_features(col("url")).alias("features")
    examples = stage(
        examples.select(xxhash64("url").alias("example"), "label", features)
    )
    n_examples, n_blocked = examples.agg(count("*"), zeroifnull(F.sum("label"))).first()
    intercept = math.log((n_blocked + 1) / (n_examples - n_blocked + 1))

    feature_rows = examples.select("example", "label", inline("features"))
    log_odds = intercept + expr("sum(weight * value)").over(
        Window.partitionBy("example")
    )
    gradient = expr("sum(error * value)") + l2 * col("weight")
    squared_grad_sum = col("squares") + gradient**2
    updated_weight = col("weight") - learning_rate * gradient / (
        1 + sqrt(squared_grad_sum)
    )
    model = feature_rows.selectExpr(
        "bucket", "0D AS weight", "0D AS squares"
    ).distinct()
    for _ in range(steps):
        updated_model = (
            feature_rows.join(broadcast(model), "bucket")
            .withColumn("error", _logistic(log_odds) - col("label"))
            .groupBy(*model.columns)
            .agg(updated_weight, squared_grad_sum)
            .drop("weight", "squares")
        )
        model = stage(updated_model.toDF(*model.columns).repartition(1))
    weights = dict(model.select("bucket", "weight").collect())
    return UrlClassifier(
        tuple(weights.get(bucket, 0.0) for bucket in range(BUCKETS)), intercept
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, matching ``rule``, ``score`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule
    matches, the URL is blocked when its score exceeds ``threshold``.

    Null URLs and URLs without ``://`` get an empty host and path. URLs are never truncated, and
    duplicate rows are preserved. Existing columns with the five output names are overwritten; all
    others pass through. Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_json = json.dumps([rule._asdict() for rule in sorted_rules])
    host, path = col("host"), col("path")

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    rule_array = from_json(
        lit(rules_json), "array<struct<verdict string, host string, path string>>"
    )
    match = get(F.filter(rule_array, matches_url), 0)
    fallback = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    url = col("url")
    url_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "score": classifier.score(url),
    }
    rule = concat(match["host"], match["path"])
    verdict = coalesce(match["verdict"], fallback)
    return pages.withColumns(url_columns).withColumns(
        {"rule": rule, "verdict": verdict}
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _hashed_ngram_features(namespace: str, text: Column, weight: float) -> Column:
    def hash_to_bucket(*characters: Column) -> Column:
        return pmod(F.hash(lit(namespace), *characters), lit(BUCKETS))

    def to_scaled_features(buckets: Column) -> Column:
        value = (weight / sqrt(size(buckets))).alias("value")
        return transform(buckets, lambda bucket: struct(bucket.alias("bucket"), value))

    def hash_ngrams(characters: Column) -> Column:
        return concat(
            *(shingles(characters, length, hash_to_bucket) for length in NGRAM_LENGTHS)
        )

    characters = split(concat(lit("^"), text, lit("$")), "")
    return bind(array_distinct(bind(characters, hash_ngrams)), to_scaled_features)
