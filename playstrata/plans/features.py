"""Jobs that aggregate the log into per-player features and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playstrata.functions.times import received_date, received_in_week, week_start
from playstrata.operators import features, profiles
from playstrata.operators.features import DEFAULT_TOP_GAMES
from playstrata.operators.log import is_play, purchased_titles
from playstrata.plans.context import JobContext
from playstrata.schema import title_columns
from playstrata.sources.feature_store import FeatureStore
from playstrata.sources.files import join_path
from playstrata.sources.tables import Data
from playstrata.sources.workspace import output_folder, write_table


def user_features(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    n_top_games: int = DEFAULT_TOP_GAMES,
) -> DataFrame:
    """Build the feature table: six measures per player, plus their hours in each top title.

    Writes ``features`` and ``titles``, which maps each ``game_NN`` column to its title.
    If fewer than ``n_top_games`` titles were played, the remaining columns are filled with 0.
    """
    log = JobContext(spark, data).log
    output = output_folder(spark, output, "user_features")
    top_games_df = write_table(
        features.top_games(log, n_top_games), join_path(output, "titles")
    )
    titles = features.titles_by_rank(top_games_df)
    padding_columns = {
        column: lit(0.0) for column in title_columns(n_top_games)[len(titles) :]
    }
    features_df = features.player_features(log, titles).withColumns(padding_columns)
    return write_table(features_df, join_path(output, "features"))


def user_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate plays and purchases into the six behavioural measures for each player."""
    return features.player_features(JobContext(spark, data).log)


def play_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Compute total, average and maximum play hours and the play count for each player."""
    return features.play_totals(JobContext(spark, data).log).selectExpr(
        "user_id",
        "total_play_hours",
        "total_play_hours / unique_games_played AS average_play_hours",
        "max_play_hours",
        "unique_games_played",
    )


def purchase_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Count distinct purchased titles for each user with at least one purchase."""
    return features.purchase_totals(purchased_titles(JobContext(spark, data).log))


def play_purchase_ratio(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each player's play-to-purchase ratio, dividing by 1 if they have no purchases."""
    return user_activity(spark, data).select(
        "user_id", "unique_games_played", "games_purchased", "play_to_purchase_ratio"
    )


def game_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Sum play hours by title."""
    return features.game_totals(JobContext(spark, data).log)


def top_games(
    spark: SparkSession, data: Data, n_top_games: int = DEFAULT_TOP_GAMES
) -> DataFrame:
    """Build the title vocabulary: the titles with the most play hours, in rank order."""
    return features.top_games(JobContext(spark, data).log, n_top_games)


def vocabulary_plays(spark: SparkSession, data: Data) -> DataFrame:
    """Filter the log to plays of titles in the saved model's vocabulary."""
    job = JobContext(spark, data)
    in_vocabulary = col("game_name").isin(list(job.model.top_games))
    return job.log.filter(is_play() & in_vocabulary).drop("behavior")


def game_pivot(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot play hours by player and vocabulary title, for players of at least one such title."""
    job = JobContext(spark, data)
    return features.title_pivot(job.log, job.model.top_games)


def user_game_hours(spark: SparkSession, data: Data) -> DataFrame:
    """Build each player's features using the saved vocabulary instead of the current top titles."""
    return JobContext(spark, data).features


def profile_features(spark: SparkSession, data: Data) -> DataFrame:
    """Convert stored profiles to feature rows in the saved model's column order."""
    job = JobContext(spark, data)
    return profiles.build_profile_features(
        job.profiles.drop("user_id"), job.model.top_games
    )


def merge_feed_features(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge the feed into the feature store in weekly batches, by received date.

    The log is read only when the store is created. Rerunning the job on the same ``output``
    merges new records and skips those already merged. Returns the current features.
    """
    job = JobContext(spark, data)
    output = output_folder(spark, output, "merge_feed_features")
    store = FeatureStore(spark, join_path(output, "features"), job.model.top_games)
    if not store.exists():
        store.create(job.log)
    received_dates = job.feed.select(received_date()).distinct().collect()
    for week_start_date in sorted({week_start(day) for (day,) in received_dates}):
        store.merge(job.feed.filter(received_in_week(week_start_date)))
    return store.read()
