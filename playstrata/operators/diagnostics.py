"""Diagnostics of how well a model fits the players it scores."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    lit,
    skewness,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from playstrata.functions import formulas
from playstrata.functions.numeric import log2_bucket, percent
from playstrata.model import SegmentationModel
from playstrata.operators import pca, scoring
from playstrata.operators.medians import unpivot_columns
from playstrata.operators.ranking import report_total, top_k_rows_per_group
from playstrata.sources.workspace import small_table

OUTLIERS_PER_PERSONA = 100

SILHOUETTE_SCHEMA = (
    "persona_id int, players bigint, mean_silhouette double, misfits bigint"
)
CORRELATION_SCHEMA = (
    "feature_a int, feature_b int, raw_correlation double, z_correlation double"
)


def skew_and_drift(features: DataFrame, model: SegmentationModel) -> DataFrame:
    """Compute each feature's raw skewness and z-score mean, standard deviation and skewness."""
    pairs = formulas.array_expr(
        f"struct(double({feature}) AS raw, {z} AS z)"
        for feature, z in zip(model.feature_columns, model.z_columns)
    )
    has_variance = F.min("pair.raw") < F.max("pair.raw")
    return (
        scoring.with_z_scores(features, model)
        .selectExpr(f"posexplode({pairs}) AS (feature_index, pair)")
        .groupBy("feature_index")
        .agg(
            count_if(col("pair.raw") != 0).alias("nonzero_players"),
            when(has_variance, skewness("pair.raw")).alias("raw_skew"),
            avg("pair.z").alias("z_mean"),
            when(has_variance, stddev_pop("pair.z"))
            .otherwise(0.0)
            .alias("z_deviation"),
            when(has_variance, skewness("pair.z")).alias("z_skew"),
        )
    )


def correlations(features: DataFrame, model: SegmentationModel) -> DataFrame:
    """Compute raw and z-score correlations for each feature pair; null if either is constant."""
    df = scoring.with_z_scores(features, model).select(
        *model.feature_columns, *model.z_columns
    )
    moments = pca.compute_moments(df)
    matrix = moments.correlation
    has_variance = moments.varies
    n = len(model.feature_columns)

    def get_corr(a: int, b: int) -> float | None:
        return float(matrix[a, b]) if has_variance[a] and has_variance[b] else None

    rows = [
        (a, b, get_corr(a, b), get_corr(n + a, n + b))
        for a, b in combinations(range(n), 2)
    ]
    return small_table(features.sparkSession, rows, CORRELATION_SCHEMA)


def silhouettes(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each persona's exact mean silhouette score using squared Euclidean distance.

    ``misfits`` counts the players with a negative score.

    A point's mean squared distance to a group is its squared distance to the group's centroid plus
    the group's variance, so two linear passes replace an all-pairs comparison. ``points`` contains
    ``persona_id`` and the coordinate ``columns``, and should be materialized.
    """
    groups = (
        unpivot_columns(points, ["persona_id"], columns)
        .groupBy("persona_id", "position")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("v"),
        )
        .groupBy("persona_id")
        .agg(
            F.max("n").alias("players"),
            sort_array(collect_list(struct("position", "mean")))["mean"].alias(
                "centre"
            ),
            F.sum("v").alias("variance"),
        )
        .collect()
    )
    if len(groups) < 2:
        zero_score_rows = [
            (group.persona_id, group.players, 0.0, 0) for group in groups
        ]
        return small_table(points.sparkSession, zero_score_rows, SILHOUETTE_SCHEMA)

    mean_distances = [
        col("distances")[i] + group.variance for i, group in enumerate(groups)
    ]
    silhouette = lit(0.0)
    for i, group in enumerate(groups):
        if group.players > 1:
            intra_dist = mean_distances[i] * (group.players / (group.players - 1))
            inter_dist = array_min(array(*mean_distances[:i], *mean_distances[i + 1 :]))
            score = zeroifnull(
                try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist))
            )
            is_member = col("persona_id") == group.persona_id
            silhouette = when(is_member, score).otherwise(silhouette)
    return (
        points.withColumn(
            "distances", scoring.squared_distances([g.centre for g in groups])
        )
        .withColumn("silhouette", silhouette)
        .groupBy("persona_id")
        .agg(
            count("*").alias("players"),
            avg("silhouette").alias("mean_silhouette"),
            count_if(col("silhouette") < 0).alias("misfits"),
        )
    )


def find_outliers(
    features: DataFrame, model: SegmentationModel, k: int = OUTLIERS_PER_PERSONA
) -> DataFrame:
    """Return the top ``k`` players per persona by outlier score (``misfit``).

    ``misfit`` is a player's squared distance to their centroid plus the ``residual``, the squared
    PCA reconstruction error of their z-scores.
    """
    components = np.array(model.components)
    residual_matrix = np.eye(components.shape[1]) - components.T @ components
    squared_errors = [
        f"pow(get(lost, {position}), 2D)" for position in range(len(residual_matrix))
    ]
    distances = scoring.squared_distances(model.centroids)
    player_errors = (
        scoring.with_points(features, model)
        .withColumn("lost", scoring.matrix_product(residual_matrix, model.z_columns))
        .select(
            "persona_id",
            "user_id",
            get(distances, "raw_cluster").alias("squared_distance"),
            expr(formulas.sum_expr(squared_errors)).alias("residual"),
        )
    )
    scored = player_errors.withColumn(
        "misfit", col("squared_distance") + col("residual")
    )
    return top_k_rows_per_group(
        scored, ["persona_id"], [desc("misfit"), "user_id"], k
    ).select("persona_id", "rank", "user_id", "squared_distance", "residual", "misfit")


def play_hours_histogram(players: DataFrame) -> DataFrame:
    """Aggregate players and hours into log2 buckets of ``total_play_hours``.

    Cumulative percentages cover each bucket and all higher ones.
    """
    buckets = players.groupBy(log2_bucket(col("total_play_hours")).alias("band")).agg(
        count("*").alias("players"), F.sum("total_play_hours").alias("hours")
    )
    # An unpartitioned window is safe: the range of a double limits it to about 1,000 buckets.
    window = Window.orderBy(desc("band"))
    return buckets.withColumns(
        {
            f"pct_{metric}_from_here": percent(
                F.sum(metric).over(window), report_total(metric)
            )
            for metric in ("players", "hours")
        }
    )
