"""Toxicity scoring with a sparse logistic regression trained by FTRL-Proximal.

Features indicate which hashed unigrams, bigrams and skip-grams occur in a text. Training follows
McMahan et al., "Ad click prediction: a view from the trenches" (2013): learning rates are
per-coordinate, and a weight is exactly 0 until its accumulated gradient exceeds the L1 penalty.
Examples are hash-partitioned into shards of bounded size, each shard is trained independently, and
the weights are averaged. The resulting sparse model is small enough to send to every task.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, lit, octet_length, pmod, xxhash64

from playstrata.llm.corpus import labelled_sample, null_to_empty
from playstrata.llm.hashing import hash_pairs, hash_words
from playstrata.sources.workspace import stage

WORD_PATTERN = re.compile(r"\w+")
MAX_HASH_BITS = 24


@dataclass(frozen=True)
class HashedFeatures:
    """Feature hashing for words and word pairs separated by up to ``max_skip`` words.

    Words and pairs each get ``2 ** hash_bits`` slots, so the far more numerous pairs cannot
    collide with words. Pairs use the smaller feature value ``pair_value``, so they need more
    support to get a non-zero weight. The last slot is the intercept.
    """

    hash_bits: int = 22
    max_skip: int = 2
    pair_value: float = 0.1

    def __post_init__(self):
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be 1 to {MAX_HASH_BITS}")

    @property
    def slots(self) -> int:
        return 2 * 2**self.hash_bits + 1

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse feature vector as distinct slot indices and their values."""
        hashes = hash_words(map(str.encode, WORD_PATTERN.findall(text.lower())))
        gaps = range(1, self.max_skip + 2)
        pair_hashes = np.concatenate(
            [hash_pairs(hashes[:-gap], hashes[gap:] + gap) for gap in gaps]
        )
        words = self._distinct_slots(hashes)
        pairs = self._distinct_slots(pair_hashes)
        slots = np.concatenate(
            [words, pairs + 2**self.hash_bits, np.int32([self.slots - 1])]
        )
        return slots, np.float16([1, self.pair_value, 1]).repeat(
            [len(words), len(pairs), 1]
        )

    def _distinct_slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.sort((hashes >> (64 - self.hash_bits)).astype(np.int32))
        return np.concatenate([slots[:1], slots[1:][slots[1:] != slots[:-1]]])


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for FTRL-Proximal training.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``toxic_weight`` is the class weight for toxic examples, which are the minority class.

    At most ``max_rows`` labelled documents are used, in shards of about ``shard_bytes`` of text.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.01
    toxic_weight: float = 3.0
    epochs: int = 6
    max_rows: int = 50_000
    shard_bytes: int = 16 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing only non-zero weights, at most ``features.slots`` of them."""

    features: HashedFeatures
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based only on its full content.

        Null texts are treated as empty, and texts without words are scored by the intercept
        alone. Identical texts get identical scores. Scoring requires no shuffle.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(self.features.slots, np.float32)
            weights[self.slots] = self.weights
            for texts in batches:
                vectors = (self.features.of(text.as_py()) for text in texts)
                scores = [
                    _predict_probability(weights[slots], values)
                    for slots, values in vectors
                ]
                yield pa.array(scores, pa.float64())

        return toxicity(null_to_empty(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Null ids and labels are ignored, and null texts are treated as empty. Identical texts are
    deduplicated into one example with their mean label, so duplicates cannot dominate training.
    Texts are never truncated, and other columns are ignored. With no examples, the model scores
    every text 0.5. The result is independent of row order and partitioning.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sample = labelled_sample(texts, labels, "toxic", settings.max_rows)
    examples = stage(sample.groupBy("text").agg(avg("label").alias("label")))
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0]
    n_shards = math.ceil((total_bytes or 1) / settings.shard_bytes)

    def train_shard(shard: pa.Table) -> pa.Table:
        return _train_shard(features, settings, shard)

    averaged = (
        examples.withColumn("draw", xxhash64("text"))
        .groupBy(pmod("draw", lit(n_shards)))
        .applyInArrow(train_shard, "slot bigint, weight double")
        .groupBy("slot")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityModel(
        features, averaged["slot"].to_numpy(), averaged["weight"].to_numpy()
    )


def _train_shard(
    features: HashedFeatures, settings: FtrlSettings, shard: pa.Table
) -> pa.Table:
    """Run FTRL-Proximal over a shard ordered by ``draw`` and return the non-zero weights.

    Names follow the paper: ``z`` is the adjusted gradient sum, ``n`` is the sum of squared
    gradients, and ``sigma`` is the increase in the inverse learning rate.
    """
    labels = shard["label"].to_numpy()
    order = shard["draw"].to_numpy().argsort()
    examples = [
        (*features.of(shard["text"][row].as_py()), float(labels[row])) for row in order
    ]
    z, n = np.zeros((2, features.slots), np.float32)
    for _ in range(settings.epochs):
        for slots, values, label in examples:
            z_old, n_old = z[slots], n[slots]
            weights = _proximal_weights(settings, z_old, n_old)
            score = _predict_probability(weights, values)
            error = (1 - label) * score - settings.toxic_weight * label * (1 - score)
            gradient = error * values.astype(np.float32)
            n[slots] = n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha
            z[slots] = z_old + gradient - sigma * weights
    slots = np.flatnonzero((z > settings.l1) | (z < -settings.l1))
    weights = _proximal_weights(settings, z[slots], n[slots])
    return pa.table({"slot": slots, "weight": weights.astype(float)})


def _proximal_weights(
    settings: FtrlSettings, z: np.ndarray, n: np.ndarray
) -> np.ndarray:
    soft_thresholded = z - z.clip(-settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _predict_probability(weights: np.ndarray, values: np.ndarray) -> float:
    return (1 + math.tanh((weights * values).sum(dtype=float) / 2)) / 2
