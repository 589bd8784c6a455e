"""Single-pass approximate aggregates using mergeable sketches, sized independently of the group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from playstrata.functions.numeric import percent
from playstrata.functions.titles import franchises_of_title
from playstrata.operators.log import has_title, has_user, is_play, is_purchase
from playstrata.operators.medians import unpivot_columns
from playstrata.operators.persona_reports import MIN_PLAYS
from playstrata.personas import NO_PERSONA
from playstrata.schema import MEASURES
from playstrata.sources.workspace import small_table

QUANTILE_PERCENTS = (25, 50, 75, 95)
WINDOW_DAYS = 7

# The relative rank error of an approximate quantile is 1 / accuracy.
MEASURE_ACCURACY = 10_000
TITLE_ACCURACY = 1_000

# 2**14 HyperLogLog buckets take at most 16 kB and have a standard error of 0.8%.
SKETCH_BITS = 14


def measure_quantiles(
    players: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of each measure per persona."""
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percents], MEASURE_ACCURACY
    )
    return (
        unpivot_columns(players, ["persona_id"], MEASURES)
        .groupBy("persona_id", "position")
        .agg(count("*").alias("players"), quantiles.alias("estimates"))
        .select("*", posexplode("estimates").alias("quantile", "estimate"))
        .select(
            "persona_id",
            get(lit(list(MEASURES)), "position").alias("measure_name"),
            get(lit(list(percents)), "quantile").alias("quantile_pct"),
            "players",
            "estimate",
        )
    )


def title_stats(labelled_plays: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """Aggregate by persona and title, keeping groups with at least ``min_plays`` plays.

    Play counts are exact; median hours and distinct player counts are approximate.
    """
    return (
        labelled_plays.filter(has_title())
        .groupBy("persona_id", "game_name")
        .agg(
            count("*").alias("plays"),
            percentile_approx("hours", 0.5, TITLE_ACCURACY).alias("median_hours"),
            hll_sketch_estimate(_user_sketch(col("user_id"))).alias("players"),
        )
        .filter(col("plays") >= min_plays)
    )


def title_audiences(log: DataFrame) -> DataFrame:
    """Build separate HyperLogLog sketches of each title's players and buyers."""
    return (
        log.filter((is_play() | is_purchase()) & has_user() & has_title())
        .groupBy("game_name")
        .agg(
            _user_sketch(when(is_play(), col("user_id"))).alias("player_sketch"),
            _user_sketch(when(is_purchase(), col("user_id"))).alias("buyer_sketch"),
        )
    )


def franchise_audiences(
    title_sketches: DataFrame, patterns: Mapping[str, str], total_players: int
) -> DataFrame:
    """Estimate distinct players and buyers per franchise by merging ``title_audiences`` sketches."""
    franchise_counts = (
        title_sketches.withColumn("franchise", explode(franchises_of_title(patterns)))
        .groupBy("franchise")
        .agg(
            count("*").alias("titles"),
            hll_sketch_estimate(hll_union_agg("player_sketch")).alias("players"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )
    return (
        small_table(title_sketches.sparkSession, zip(patterns), "franchise string")
        .join(franchise_counts, "franchise", "left")
        .fillna(0)
        .withColumn("pct_of_users", percent(col("players"), lit(total_players)))
    )


def rolling_active_players(
    records: DataFrame, players: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count plays and approximate distinct users per persona over the trailing ``window_days``.

    Only end dates with at least one play, by any persona, are returned. Sketches are built once
    per day and persona, so only those few rows are replicated across windows.
    """
    daily_sketches = (
        records.filter(is_play() & has_user())
        .groupBy("user_id", "log_date")
        .count()
        .join(players.select("user_id", "persona_id"), "user_id", "left")
        .fillna({"persona_id": NO_PERSONA})
        .groupBy("log_date", "persona_id")
        .agg(
            F.sum("count").alias("plays"), _user_sketch(col("user_id")).alias("sketch")
        )
    )
    rolling = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("log_date", "age").alias("end_date"), "persona_id")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_players"),
            F.min("age").alias("idle_days"),
        )
    )
    return (
        rolling.withColumn(
            "idle_days", F.min("idle_days").over(Window.partitionBy("end_date"))
        )
        .filter(col("idle_days") == 0)
        .drop("idle_days")
    )


def _user_sketch(user_id: Column) -> Column:
    return hll_sketch_agg(user_id, SKETCH_BITS)
