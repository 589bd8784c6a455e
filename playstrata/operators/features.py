"""Build one feature row per player from the typed log.

A player is a user with at least one play. Plays and purchases are each aggregated to one row per
user before the join. Both aggregations combine on the map side and leave their result partitioned
by user, so a very active user does not skew a task and the join needs no further shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    count,
    desc,
    expr,
    when,
)

from playstrata.functions.titles import title_position
from playstrata.operators.log import (
    has_title,
    has_user,
    is_play,
    is_purchase,
    purchased_titles,
)
from playstrata.operators.ranking import top_k_rows
from playstrata.schema import MEASURES, title_columns

DEFAULT_TOP_GAMES = 20


def game_totals(log: DataFrame) -> DataFrame:
    """Sum play hours per title, including plays with a null user and excluding null titles."""
    return (
        log.filter(is_play() & has_title())
        .groupBy("game_name")
        .agg(F.sum("hours").alias("total_hours"))
    )


def rank_titles(totals: DataFrame, n_top_games: int) -> DataFrame:
    """Return the top ``game_totals`` rows by hours, ranked from 1. Ties are broken by title."""
    ranked = top_k_rows(totals, [desc("total_hours"), "game_name"], n_top_games)
    return ranked.select("rank", "game_name", "total_hours")


def top_games(log: DataFrame, n_top_games: int = DEFAULT_TOP_GAMES) -> DataFrame:
    """Return the most played titles, which form the model's training vocabulary."""
    return rank_titles(game_totals(log), n_top_games)


def titles_by_rank(ranked: DataFrame) -> list[str]:
    """Collect ``top_games`` output into the title list that defines the feature column order."""
    return [title for _, title in sorted(ranked.select("rank", "game_name").collect())]


def play_totals(
    log: DataFrame,
    titles: Sequence[str] = (),
    keys: Sequence[str] = ("user_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute partial play aggregates per ``keys`` that can be merged across batches.

    ``unique_games_played`` counts play rows, including duplicates and plays with a null title.
    ``extra_aggs`` are additional aggregates to compute over the plays.
    """
    title_hours = [
        expr(f"sum(if(position = {position}, hours, 0D)) AS {column}")
        for position, column in enumerate(title_columns(len(titles)), start=1)
    ]
    return (
        log.filter(is_play() & has_user())
        .withColumn("position", title_position(titles))
        .groupBy(*keys)
        .agg(
            F.sum("hours").alias("total_play_hours"),
            F.max("hours").alias("max_play_hours"),
            count("*").alias("unique_games_played"),
            *title_hours,
            *extra_aggs,
        )
    )


def purchase_totals(
    purchases: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Count ``games_purchased`` per ``keys``. The input must be deduplicated by user and title."""
    return purchases.groupBy(*keys).agg(count("*").alias("games_purchased"))


def purchase_lists(log: DataFrame) -> DataFrame:
    """Collect each user's distinct titles into ``purchased``, bounded by the catalogue size."""
    purchases = log.filter(is_purchase() & has_user() & has_title())
    return purchases.groupBy("user_id").agg(collect_set("game_name").alias("purchased"))


def with_purchase_count(totals: DataFrame) -> DataFrame:
    return totals.withColumn("games_purchased", array_size("purchased").cast("bigint"))


def merge_aggregates(n_titles: int) -> dict[str, str]:
    """Map each column of the play and purchase totals to the SQL aggregate that merges it."""
    sum_cols = [
        "total_play_hours",
        "unique_games_played",
        "games_purchased",
        *title_columns(n_titles),
    ]
    return {"max_play_hours": "max(max_play_hours)"} | {
        name: f"sum({name})" for name in sum_cols
    }


def record_totals(records: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Convert each batch or streaming feed record into an increment to its user's totals.

    Plays keep ``record_id`` and purchases keep ``game_name`` as their per-user deduplication key.
    """
    hours = when(is_play(), col("hours"))
    valid_records = records.filter(
        has_user() & (is_play() | is_purchase() & has_title())
    )
    return valid_records.withColumn("position", title_position(titles)).select(
        "user_id",
        when(is_play(), col("record_id")).alias("record_id"),
        when(is_purchase(), col("game_name")).alias("game_name"),
        hours.alias("total_play_hours"),
        hours.alias("max_play_hours"),
        is_play().cast("bigint").alias("unique_games_played"),
        when(is_purchase(), array("game_name")).alias("purchased"),
        *[
            when(col("position") == position, hours).alias(column)
            for position, column in enumerate(title_columns(len(titles)), start=1)
        ],
    )


def union_totals(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames of totals by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_user_totals(
    totals: DataFrame, n_titles: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Merge totals per user into features, ``purchased`` and the max of each ``carried`` column."""
    aggs = merge_aggregates(n_titles) | {name: f"max({name})" for name in carried}
    # The same title can appear in several of a user's lists, so summing counts would overcount.
    del aggs["games_purchased"]
    aggs["purchased"] = "array_distinct(flatten(collect_list(purchased)))"
    merged = totals.groupBy("user_id").agg(
        *[expr(agg).alias(name) for name, agg in aggs.items()]
    )
    return build_feature_rows(
        with_purchase_count(merged), n_titles, ["user_id", "purchased", *carried]
    )


def build_feature_rows(
    totals: DataFrame, n_titles: int, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Select ``keys`` and derive the feature columns from nullable play and purchase totals."""
    n_plays = "coalesce(unique_games_played, 0L)"
    n_purchased = "coalesce(games_purchased, 0L)"
    return totals.selectExpr(
        *keys,
        "coalesce(total_play_hours, 0D) AS total_play_hours",
        "total_play_hours / greatest(unique_games_played, 1L) AS average_play_hours",
        "max_play_hours",
        f"{n_plays} AS unique_games_played",
        f"{n_purchased} AS games_purchased",
        f"{n_plays} / greatest({n_purchased}, 1L) AS play_to_purchase_ratio",
        *[f"coalesce({column}, 0D) AS {column}" for column in title_columns(n_titles)],
    )


def select_title_features(
    df: DataFrame, titles: Sequence[str], subset: Sequence[str]
) -> DataFrame:
    """Project features built for ``titles`` onto ``subset``, renumbering the title columns."""
    column_by_title = dict(zip(titles, title_columns(len(titles))))
    aliases = [
        f"{column_by_title[title]} AS {name}"
        for title, name in zip(subset, title_columns(len(subset)))
    ]
    return df.selectExpr("user_id", *MEASURES, *aliases)


def has_played() -> Column:
    """Match feature rows with at least one play, excluding purchase-only users."""
    return col("unique_games_played") > 0


def player_features(log: DataFrame, titles: Sequence[str] = ()) -> DataFrame:
    """Return one row per player: ``user_id``, the six measures and hours in each of ``titles``."""
    purchases = purchase_totals(purchased_titles(log))
    totals = play_totals(log, titles).join(purchases.hint("merge"), "user_id", "left")
    return build_feature_rows(totals, len(titles))


def title_pivot(log: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Pivot play hours into one column per title, for users who played any of ``titles``."""
    filtered_log = log.filter(col("game_name").isin(list(titles)))
    return play_totals(filtered_log, titles).select(
        "user_id", *title_columns(len(titles))
    )
