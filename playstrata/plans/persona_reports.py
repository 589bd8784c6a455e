"""Reports that profile and compare personas."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.operators import persona_reports, rules, scoring
from playstrata.operators.persona_reports import (
    FIGURE_KEYS,
    MIN_PLAYERS,
    MIN_PLAYS,
    TOP_TITLES,
)
from playstrata.plans.context import JobContext
from playstrata.sources.files import join_path
from playstrata.sources.tables import Data
from playstrata.sources.workspace import output_folder, write_table


def persona_report(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    top: int = TOP_TITLES,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Report each persona's size, median measures and top titles from a single scoring pass.

    Writes ``report``, partitioned by section, with one row per metric.
    """
    job = JobContext(spark, data)
    report_df = persona_reports.full_report(
        job.log, job.stored_players, job.catalogue, top, min_plays
    )
    output = output_folder(spark, output, "persona_report")
    written_df = write_table(
        report_df, join_path(output, "report"), partition_by=["section"]
    )
    return written_df.coalesce(1).orderBy(FIGURE_KEYS)


def persona_sizes(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each persona's player count and share of all players."""
    job = JobContext(spark, data)
    return persona_reports.sizes(job.players, job.catalogue)


def persona_medians(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the exact medians of the six measures for each persona."""
    job = JobContext(spark, data)
    return persona_reports.typical_players(job.players, job.catalogue)


def persona_game_stats(
    spark: SparkSession, data: Data, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Compute exact median hours per play for each persona and title that meets ``min_plays``."""
    job = JobContext(spark, data)
    plays_df = scoring.label_plays(job.log, job.stored_players)
    return persona_reports.title_medians(plays_df, ["persona_id"], min_plays)


def persona_top_games(
    spark: SparkSession, data: Data, top: int = TOP_TITLES, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Find each persona's top titles by median hours per play, among those meeting ``min_plays``."""
    job = JobContext(spark, data)
    return persona_reports.top_titles(
        job.log, job.stored_players, job.catalogue, top, min_plays
    )


def persona_title_lift(
    spark: SparkSession, data: Data, min_players: int = MIN_PLAYERS
) -> DataFrame:
    """Compute lift: each title's play rate within a persona relative to its overall play rate."""
    job = JobContext(spark, data)
    return persona_reports.title_lift(job.log, job.stored_players, min_players)


def persona_rules(
    spark: SparkSession, data: Data, max_conditions: int = rules.MAX_CONDITIONS
) -> DataFrame:
    """Explain the model with threshold rules on the measures, and report how often each holds."""
    return rules.learn_rules(JobContext(spark, data).stored_players, max_conditions)
