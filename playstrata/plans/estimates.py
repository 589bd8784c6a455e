"""Cheaper, approximate versions of the exact reports, for very large or frequent runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from playstrata.operators import estimates, scoring
from playstrata.operators.log import deduplicate_feed, is_play
from playstrata.operators.persona_reports import MIN_PLAYS
from playstrata.plans.context import JobContext
from playstrata.sources.files import join_path
from playstrata.sources.tables import Data
from playstrata.sources.workspace import output_folder, write_table


def approx_persona_quantiles(
    spark: SparkSession,
    data: Data,
    percents: Sequence[int] = estimates.QUANTILE_PERCENTS,
) -> DataFrame:
    """Compute approximate quantiles of each measure per persona."""
    return estimates.measure_quantiles(JobContext(spark, data).players, percents)


def approx_persona_game_stats(
    spark: SparkSession, data: Data, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Estimate median hours and distinct players per persona and title meeting ``min_plays``."""
    job = JobContext(spark, data)
    return estimates.title_stats(
        scoring.label_plays(job.log, job.stored_players), min_plays
    )


def approx_franchise_reach(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Estimate each tracked franchise's distinct players and buyers from per-title sketches.

    Writes ``title_audiences`` and ``player_count``, so the reach of any other set of titles can
    be estimated later without rescanning the log.
    """
    job = JobContext(spark, data)
    output = output_folder(spark, output, "approx_franchise_reach")
    sketches = write_table(
        estimates.title_audiences(job.log), join_path(output, "title_audiences")
    )
    count_df = job.log.filter(is_play()).agg(count_distinct("user_id").alias("players"))
    total_players = (
        write_table(count_df, join_path(output, "player_count")).first().players
    )
    return estimates.franchise_audiences(sketches, job.franchises, total_players)


def approx_weekly_active_players(
    spark: SparkSession, data: Data, days: int = estimates.WINDOW_DAYS
) -> DataFrame:
    """Estimate each persona's distinct active players over a rolling window of the feed."""
    job = JobContext(spark, data)
    return estimates.rolling_active_players(
        deduplicate_feed(job.feed), job.players, days
    )
