"""Streaming jobs that score requests and maintain prediction and traffic tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    struct,
    when,
)

from playstrata.functions.times import received_date, request_time
from playstrata.operators import scoring
from playstrata.operators.requests import label_requests
from playstrata.personas import NO_PERSONA
from playstrata.schema import PREDICTION_COLUMNS
from playstrata.sources.files import join_path
from playstrata.sources.landing import LandingTable
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.versions import KeyedTable
from playstrata.sources.workspace import output_folder
from playstrata.streaming.pace import AVAILABLE_NOW, TriggerSettings

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

RESPONSE_SCHEMA = """
    request_id bigint, model_name string, is_valid boolean, assigned_cluster int, received_date date
"""
OUTCOME_SCHEMA = """
    request_id bigint, request_date date, request_hour int, outcome int, is_late boolean
"""
TRAFFIC_KEYS = ["request_date", "request_hour", "outcome"]
TRAFFIC_SCHEMA = """
    request_date date, request_hour int, outcome int, requests bigint, late_requests bigint
"""


def score_request_stream(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Predict a persona and an action for each incoming JSON request, rejecting invalid ones.

    Appends JSON lines to ``answers``: predictions under ``is_valid=true``, and rejected bodies
    with their errors under ``is_valid=false``. The model is loaded once, before the stream starts.
    """
    tables = InputTables(spark, data)
    model = tables.model
    responses_df = label_requests(
        tables.request_stream(pace.files_per_batch), model
    ).select(
        "request_id",
        "is_valid",
        *scoring.prediction_columns(tables.catalogue),
        *[when(~col("is_valid"), col(name)).alias(name) for name in ("errors", "body")],
    )
    output = output_folder(spark, output, "score_request_stream")
    path = join_path(output, "answers")
    writer = (
        responses_df.writeStream.format("json")
        .partitionBy("is_valid")
        .option("path", path)
    )
    pace.run(writer, output)
    written_df = spark.read.schema(responses_df.schema).json(path)
    return written_df.select("request_id", "is_valid", *PREDICTION_COLUMNS)


def answer_requests_once(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Write responses to ``answers``, deduplicated by request ID and tagged with the model name.

    The model name is its registry name, falling back to the name of its saved version.
    To deploy another model, restart the job with that model. Existing responses are never
    updated, even if their request is redelivered.
    """
    tables = InputTables(spark, data)
    model_name, model = tables.named_model

    def build_responses(requests_df: DataFrame) -> DataFrame:
        return label_requests(requests_df, model).select(
            "request_id",
            lit(model_name).alias("model_name"),
            "is_valid",
            col("persona_id").alias("assigned_cluster"),
            "received_date",
        )

    output = output_folder(spark, output, "answer_requests_once")
    path = join_path(output, "answers")
    table = LandingTable(
        spark, path, RESPONSE_SCHEMA, "request_id", "received_date", build_responses
    )
    stream_df = tables.request_stream(pace.files_per_batch)
    dated_df = stream_df.withColumn("received_date", received_date())
    pace.run(dated_df.writeStream.foreachBatch(table.insert), output)
    return table.read().drop("received_date")


def stream_latest_prediction(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the result of each user's most recently sent valid request into ``predictions``.

    Streaming state is one small row per user, and only users with new requests are rewritten.
    """
    tables = InputTables(spark, data)
    model = tables.model
    requests_df = tables.request_stream(pace.files_per_batch).filter(
        col("user_id").isNotNull()
    )
    latest_df = (
        label_requests(requests_df, model)
        .filter("is_valid")
        .groupBy("user_id")
        .agg(F.max(struct(request_time(), "request_id", "persona_id")).alias("newest"))
        .select("user_id", "newest.request_id", "newest.persona_id")
        .select("user_id", "request_id", *scoring.prediction_columns(tables.catalogue))
    )
    output = output_folder(spark, output, "stream_latest_prediction")
    table = KeyedTable(
        spark, join_path(output, "predictions"), latest_df.schema.toDDL(), ["user_id"]
    )

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        # Don't skip replayed batches: Spark only updates its state when the batch is consumed.
        table.upsert(updates_df)

    pace.run(
        latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )
    return table.read()


def stream_request_traffic(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate total and late request counts by hour and outcome into ``traffic``.

    The outcome is the persona ID, or -1 if rejected. Late requests update their event-time hour.
    """
    tables = InputTables(spark, data)
    model = tables.model

    def compute_outcomes(requests_df: DataFrame) -> DataFrame:
        return label_requests(requests_df, model).select(
            "request_id",
            "request_date",
            hour(request_time()).alias("request_hour"),
            coalesce("persona_id", lit(NO_PERSONA)).alias("outcome"),
            expr(f"sent_at < received_at - {LATENESS_THRESHOLD}").alias("is_late"),
        )

    output = output_folder(spark, output, "stream_request_traffic")
    path = join_path(output, "requests")
    landing_table = LandingTable(
        spark, path, OUTCOME_SCHEMA, "request_id", "request_date", compute_outcomes
    )
    traffic_table = KeyedTable(
        spark, join_path(output, "traffic"), TRAFFIC_SCHEMA, TRAFFIC_KEYS
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        inserted = landing_table.insert(batch_df, batch_id)
        counts_df = inserted.rows.groupBy(*TRAFFIC_KEYS).agg(
            count("*").alias("requests"), count_if("is_late").alias("late_requests")
        )
        traffic_table.add(counts_df, batch_id, within=inserted.touched("request_date"))

    stream_df = tables.request_stream(pace.files_per_batch)
    dated_df = stream_df.withColumn("request_date", request_time().cast("date"))
    pace.run(dated_df.writeStream.foreachBatch(aggregate_batch), output)
    return traffic_table.read()
