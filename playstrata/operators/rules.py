"""Surrogate threshold rules that approximate a model for non-technical readers."""

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    lit,
    max_by,
    struct,
)

from playstrata.operators.ranking import report_rank
from playstrata.schema import MEASURES

MAX_CONDITIONS = 3
THRESHOLDS_PER_MEASURE = 512

TREE_LINE = re.compile(
    r"  ( *)(?:(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: .*)"
)


class Condition(NamedTuple):
    measure: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        threshold = np.format_float_positional(self.threshold, trim="-")
        return f"{self.measure} {self.operator} {threshold}"

    def holds(self) -> Column:
        within_threshold = col(self.measure) <= self.threshold
        return within_threshold if self.operator == "<=" else ~within_threshold


def learn_rules(players: DataFrame, max_conditions: int = MAX_CONDITIONS) -> DataFrame:
    """Fit a shallow decision tree on the measures to predict ``persona_id``; return its leaf rules.

    Every player matches exactly one rule, and the counts are exact. ``players`` should be
    materialized.
    """
    rules = (
        [[]]
        if players.isEmpty()
        else list(_parse_leaf_conditions(_fit_decision_tree(players, max_conditions)))
    )
    predicates = [reduce(and_, map(Condition.holds, rule), lit(True)) for rule in rules]
    descriptions = lit([" and ".join(map(str, rule)) for rule in rules])
    leaf = array_position(array(*predicates), True).cast("int")
    majority_key = struct("count", -col("persona_id"))
    return (
        players.groupBy(leaf.alias("leaf"), "persona_id")
        .count()
        .groupBy("leaf")
        .agg(
            max_by("persona_id", majority_key).alias("persona_id"),
            F.sum("count").alias("players"),
            F.max("count").alias("correct_players"),
        )
        .select(
            report_rank(["leaf"]).alias("rule_no"),
            element_at(descriptions, col("leaf")).alias("conditions"),
            "persona_id",
            "players",
            "correct_players",
        )
    )


def _fit_decision_tree(players: DataFrame, max_depth: int) -> str:
    training_df = players.select(
        col("persona_id").cast("double").alias("label"),
        array_to_vector(array(*MEASURES)).alias("features"),
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=THRESHOLDS_PER_MEASURE, seed=0
    )
    return classifier.fit(training_df).toDebugString


def _parse_leaf_conditions(debug_string: str) -> Iterator[list[Condition]]:
    """Yield each root-to-leaf path's conditions. PySpark exposes a tree only as indented text."""
    path = []
    for match in filter(None, map(TREE_LINE.fullmatch, debug_string.splitlines())):
        indent, feature, operator, threshold = match.groups()
        path = path[: len(indent)]
        if feature is None:
            yield path
        else:
            path.append(Condition(MEASURES[int(feature)], operator, float(threshold)))
