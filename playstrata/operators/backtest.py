"""Backtesting of how well the personas derived from a log predict later player behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from playstrata.operators.features import play_totals
from playstrata.operators.joins import apply_bloom_filter
from playstrata.operators.log import has_user, build_user_libraries

OUTCOMES = ("play_hours", "new_purchases", "backlog_started")


def compute_holdout_outcomes(log: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute each user's ``OUTCOMES`` from materialized ``holdout`` records that follow the log.

    ``new_purchases`` counts purchased titles not already purchased in the log. ``backlog_started``
    counts titles purchased in the log whose first play of more than 0 hours is in the holdout.
    """
    join_keys = ["user_id", "game_name"]
    holdout = holdout.filter(has_user())
    history = build_user_libraries(
        apply_bloom_filter(log.filter(has_user()), holdout, join_keys)
    ).selectExpr(*join_keys, "is_purchased AS was_bought", "is_started AS was_started")
    title_counts = (
        build_user_libraries(holdout)
        .join(history, join_keys, "left")
        .fillna(False)
        .groupBy("user_id")
        .agg(
            expr("count_if(is_purchased AND NOT was_bought) AS new_purchases"),
            expr(
                "count_if(is_started AND was_bought AND NOT was_started) AS backlog_started"
            ),
        )
    )
    hours = play_totals(holdout).select(
        "user_id", col("total_play_hours").alias("play_hours")
    )
    return hours.join(title_counts, "user_id", "full")


def outcomes_by_persona(players: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the mean, ``lift`` and ``explained`` variance per persona and outcome.

    Players missing from ``outcomes`` count as 0. ``lift`` is the persona mean divided by the
    overall mean, and ``explained`` is the between-persona share of the variance (eta squared).
    """
    outcome_columns = [zeroifnull(name).cast("double").alias(name) for name in OUTCOMES]
    persona_stats = (
        players.join(outcomes, "user_id", "left")
        .unpivot("persona_id", outcome_columns, "outcome", "amount")
        .groupBy("persona_id", "outcome")
        .agg(
            count("*").alias("players"),
            count_if(col("amount") > 0).alias("responders"),
            F.sum("amount").alias("total"),
            var_pop("amount").alias("variance"),
            F.min("amount").alias("least"),
            F.max("amount").alias("most"),
        )
    )
    outcome_window = Window.partitionBy("outcome")

    def window_sum(value: Column | str) -> Column:
        return F.sum(value).over(outcome_window)

    mean = col("total") / col("players")
    overall_mean = window_sum("total") / window_sum("players")
    persona_stats = persona_stats.withColumn("gap", mean - overall_mean)
    ss_between = window_sum(col("players") * col("gap") ** 2)
    ss_within = window_sum(col("players") * col("variance"))
    has_variance = F.min("least").over(outcome_window) < F.max("most").over(
        outcome_window
    )
    return persona_stats.select(
        "persona_id",
        "outcome",
        "players",
        "responders",
        mean.alias("mean_outcome"),
        try_divide(mean, overall_mean).alias("lift"),
        when(has_variance, try_divide(ss_between, ss_between + ss_within)).alias(
            "explained"
        ),
    )
