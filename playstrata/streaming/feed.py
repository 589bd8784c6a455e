"""Streaming jobs that maintain tables from the live activity feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from playstrata.operators import features, scoring
from playstrata.operators.features import DEFAULT_TOP_GAMES
from playstrata.operators.log import has_title, is_play, parse_feed
from playstrata.operators.ranking import top_k_rows_per_group
from playstrata.schema import RECORD_SCHEMA
from playstrata.sources.feature_store import FeatureStore
from playstrata.sources.files import join_path
from playstrata.sources.landing import LandingTable
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.versions import KeyedTable
from playstrata.sources.workspace import output_folder
from playstrata.streaming.pace import AVAILABLE_NOW, TriggerSettings

TOTAL_SCHEMA = "log_date date, game_name string, total_hours double, plays bigint"
RANKING_SCHEMA = """
    log_date date, rank int, game_name string, total_hours double, plays bigint, in_model boolean
"""
PERSONA_TABLE_SCHEMA = """
    user_id bigint, total_play_hours double, unique_games_played bigint, games_purchased bigint,
    persona_id int, first_persona_id int
"""


def stream_append_feed(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated feed records to the typed ``log`` table, partitioned by ``log_date``."""
    records = parse_feed(InputTables(spark, data).feed_stream(pace.files_per_batch))
    output = output_folder(spark, output, "stream_append_feed")
    table = LandingTable(
        spark, join_path(output, "log"), RECORD_SCHEMA, "record_id", "log_date"
    )
    pace.run(records.writeStream.foreachBatch(table.insert), output)
    return table.read().drop("received_date")


def stream_daily_top_games(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
    top: int = DEFAULT_TOP_GAMES,
) -> DataFrame:
    """Maintain ``ranking``: each day's top titles by hours, and whether the model tracks them.

    Each batch adds its new plays to ``totals`` and re-ranks only the affected dates, however old.
    """
    tables = InputTables(spark, data)
    in_model = col("game_name").isin(list(tables.model.top_games))
    plays = parse_feed(tables.feed_stream(pace.files_per_batch)).filter(
        is_play() & has_title()
    )

    output = output_folder(spark, output, "stream_daily_top_games")
    plays_table = LandingTable(
        spark, join_path(output, "plays"), RECORD_SCHEMA, "record_id", "log_date"
    )
    totals = KeyedTable(
        spark, join_path(output, "totals"), TOTAL_SCHEMA, ["log_date", "game_name"]
    )
    ranking = KeyedTable(
        spark, join_path(output, "ranking"), RANKING_SCHEMA, ["log_date", "rank"]
    )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        inserted = plays_table.insert(batch_df, batch_id)
        date_filter = inserted.touched("log_date")
        increments = inserted.rows.groupBy(*totals.keys).agg(
            F.sum("hours").alias("total_hours"), count("*").alias("plays")
        )
        totals.add(increments, batch_id, within=date_filter)
        top_games = top_k_rows_per_group(
            totals.read().filter(date_filter),
            ["log_date"],
            [desc("total_hours"), "game_name"],
            top,
        )
        ranking.upsert(top_games.withColumn("in_model", in_model), batch_id)

    pace.run(plays.writeStream.foreachBatch(update_ranking), output)
    return ranking.read()


def stream_player_personas(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``personas``: each player's persona based on the log and all feed records so far.

    The log is read only on the first run, and its totals bootstrap the stream. The state store then
    holds one row per user with their totals and purchased titles, plus the deduplication keys of
    processed records. Each batch looks up, relabels and upserts only the players it contains.
    Records can be arbitrarily late, so the state never expires. ``first_persona_id`` is the label
    from the log alone, and is null for players with no plays in the log.
    """
    tables = InputTables(spark, data)
    model = tables.model
    output = output_folder(spark, output, "stream_player_personas")
    store = FeatureStore(
        spark, join_path(output, "features"), model.top_games, seekable=False
    )
    personas = KeyedTable(
        spark, join_path(output, "personas"), PERSONA_TABLE_SCHEMA, ["user_id"]
    )

    if not store.exists():
        store.create(tables.log)
    first_persona = when(features.has_played(), col("persona_id"))
    initial_totals = scoring.label(store.opening_stream(), model)
    records = parse_feed(tables.feed_stream(pace.files_per_batch))
    increments = features.record_totals(records, model.top_games)
    totals = features.union_totals(
        initial_totals.withColumn("first_persona_id", first_persona),
        increments.dropDuplicates(["user_id", "record_id", "game_name"]),
    )
    user_totals = features.merge_user_totals(
        totals, len(model.top_games), carried=["first_persona_id"]
    )
    labelled = scoring.label(user_totals.filter(features.has_played()), model)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Rewrite replayed batches rather than skip them: state only updates if a batch is consumed.
        personas.upsert(batch_df)

    pace.run(
        labelled.writeStream.outputMode("update").foreachBatch(upsert_batch), output
    )
    return personas.read()
