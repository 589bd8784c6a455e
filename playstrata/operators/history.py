"""Persona history per player, as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, row_number

from playstrata.model import SegmentationModel
from playstrata.operators import features, scoring
from playstrata.operators.log import has_title, has_user, is_purchase
from playstrata.schema import LOG_COLUMNS


def build_persona_intervals(
    log: DataFrame, records: DataFrame, model: SegmentationModel
) -> DataFrame:
    """Return one row per player and contiguous interval with the same persona.

    A player is labelled from the undated ``log``, and again at the end of every date on which
    they have ``records``. ``valid_from`` is null for an interval that starts in the undated log,
    and ``valid_to`` is null for the current interval.

    Rows are aggregated by user and date before any window is applied, so window partition size
    depends on the number of dates rather than on how many records a user has.
    """
    # Undated log rows get a null date, which sorts first.
    events = log.unionByName(
        records.select(*LOG_COLUMNS, "log_date"), allowMissingColumns=True
    )
    keys = ["user_id", "log_date"]
    n_titles = len(model.top_games)

    first_purchases = (
        events.filter(is_purchase() & has_user() & has_title())
        .groupBy("user_id", "game_name")
        .agg(expr("if(every(log_date IS NOT NULL), min(log_date), NULL) AS log_date"))
    )
    daily_totals = features.play_totals(events, model.top_games, keys).unionByName(
        features.purchase_totals(first_purchases, keys), allowMissingColumns=True
    )
    # A date can have both a play row and a purchase row. The range frame gives both the same
    # totals, so the second never starts a new interval.
    over_clause = "OVER (PARTITION BY user_id ORDER BY log_date)"
    running_totals = daily_totals.selectExpr(
        *keys,
        *[
            f"{agg} {over_clause} AS {name}"
            for name, agg in features.merge_aggregates(n_titles).items()
        ],
    )
    players = features.build_feature_rows(running_totals, n_titles, keys).filter(
        features.has_played()
    )
    labelled = scoring.label(players, model)

    user_window = Window.partitionBy("user_id").orderBy("log_date")
    return (
        labelled.withColumn("before", lag("persona_id").over(user_window))
        .filter(~col("persona_id").eqNullSafe(col("before")))
        .select(
            "user_id",
            row_number().over(user_window).alias("spell"),
            "persona_id",
            col("log_date").alias("valid_from"),
            lead("log_date").over(user_window).alias("valid_to"),
        )
    )
