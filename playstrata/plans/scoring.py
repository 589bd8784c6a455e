"""Jobs that assign personas to players, plays and profiles using the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playstrata.operators import history, profiles, scoring
from playstrata.operators.log import deduplicate_feed
from playstrata.operators.requests import validate_requests
from playstrata.personas import SPECIALIST
from playstrata.plans.context import JobContext
from playstrata.schema import MEASURES, TITLE_HOURS
from playstrata.sources.files import join_path
from playstrata.sources.tables import Data
from playstrata.sources.workspace import materialize, output_folder, write_table


def score_log(spark: SparkSession, data: Data, output: str | None = None) -> DataFrame:
    """Score every player in the log without refitting the model.

    Writes ``players`` with all feature columns for reuse by downstream reports. Returns each
    player's measures and persona.
    """
    job = JobContext(spark, data)
    labelled_df = scoring.label(job.features, job.model).select(
        "*", scoring.persona_name(job.catalogue)
    )
    written_df = write_table(
        labelled_df, join_path(output_folder(spark, output, "score_log"), "players")
    )
    return written_df.select("user_id", *MEASURES, "persona_id", "persona")


def persona_lookup(spark: SparkSession, data: Data) -> DataFrame:
    """Map each player's raw cluster to its persona ID, persona name and marketing action."""
    job = JobContext(spark, data)
    return job.players.select(
        "user_id", "raw_cluster", *scoring.prediction_columns(job.catalogue)
    )


def persona_members(
    spark: SparkSession, data: Data, persona_id: int = SPECIALIST
) -> DataFrame:
    """List one persona's players with their measures."""
    members_df = JobContext(spark, data).players.filter(col("persona_id") == persona_id)
    return members_df.select("user_id", *MEASURES, "persona_id")


def label_plays(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Join each play to its player's persona and write the result as ``plays`` for analysts.

    Plays without a user are retained with a null persona.
    """
    job = JobContext(spark, data)
    plays_df = scoring.label_plays(job.log, job.stored_players, how="left")
    labelled_df = plays_df.select("*", scoring.persona_name(job.catalogue))
    return write_table(
        labelled_df, join_path(output_folder(spark, output, "label_plays"), "plays")
    )


def score_profiles(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Assign a persona and marketing action to each stored profile, and write ``predictions``.

    No profile is rejected: missing and non-finite values are treated as 0.
    """
    job = JobContext(spark, data)
    labelled_df = profiles.label_profiles(job.profiles, job.model)
    predictions_df = labelled_df.select(
        "profile_id", *scoring.prediction_columns(job.catalogue)
    )
    output = output_folder(spark, output, "score_profiles")
    return write_table(predictions_df, join_path(output, "predictions"))


def validate_profiles(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate JSON requests, then split them into valid and invalid sets.

    Writes ``profiles`` in the batch scoring input schema, and ``quarantine`` with each invalid
    body and its failing fields. Returns the validation result for every request.
    """
    requests_df = (
        JobContext(spark, data)
        .requests.select("request_id", "user_id", "body")
        .distinct()
    )
    rejected_body = when(~col("is_valid"), col("body"))
    validated_df = materialize(
        validate_requests(requests_df).withColumn("body", rejected_body)
    )

    output = output_folder(spark, output, "validate_profiles")
    valid_df = validated_df.filter("is_valid").select(
        col("request_id").alias("profile_id"), "user_id", *MEASURES, TITLE_HOURS
    )
    invalid_df = validated_df.filter(~col("is_valid")).select(
        "request_id", "user_id", "body", "errors"
    )
    write_table(valid_df, join_path(output, "profiles"))
    write_table(invalid_df, join_path(output, "quarantine"))
    return validated_df.select("request_id", "is_valid", "errors", *MEASURES)


def persona_history(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Build each player's persona validity intervals from the feed and write them as ``history``."""
    job = JobContext(spark, data)
    intervals_df = history.build_persona_intervals(
        job.log, deduplicate_feed(job.feed), job.model
    )
    return write_table(
        intervals_df,
        join_path(output_folder(spark, output, "persona_history"), "history"),
    )
