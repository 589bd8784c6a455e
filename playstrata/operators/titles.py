"""Title-level aggregations of the log: purchases, plays and co-occurrence."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    pmod,
    try_divide,
    xxhash64,
)

from playstrata.functions import kernels
from playstrata.operators.joins import join_lookup
from playstrata.operators.log import has_user, build_user_libraries, played_titles
from playstrata.operators.ranking import top_k_rows_per_group, with_global_rank
from playstrata.sources.workspace import materialize, stage

TOP_PARTNERS = 10
MIN_SHARED_PLAYERS = 3

TITLES_PER_BLOCK = 1024
ENTRIES_PER_SHARD = 4_000_000


def compute_play_rates(log: DataFrame) -> DataFrame:
    """Compute each title's plays, hours, buyers, players and share of buyers who started it."""
    is_buyer = has_user() & col("is_purchased")
    return (
        build_user_libraries(log)
        .groupBy("game_name")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("hours").alias("total_hours"),
            count_if(is_buyer).alias("buyers"),
            count_if(has_user() & (col("plays") > 0)).alias("players"),
            count_if(is_buyer & col("is_started")).alias("playing_buyers"),
        )
        .withColumn("play_rate", try_divide("playing_buyers", "buyers"))
    )


def top_co_played_titles(
    log: DataFrame, k: int = TOP_PARTNERS, min_shared: int = MIN_SHARED_PLAYERS
) -> DataFrame:
    """Return the top ``k`` co-played titles for each title, by exact shared player count.

    ``overlap`` is the Jaccard similarity of the two titles' player sets.

    The counts are the product of the player-by-title matrix with its transpose. Exploding each
    player's title pairs would turn one large library into millions of rows, so the product is
    computed tile by tile instead, and each task emits only counts aggregated over many players.
    """
    player_titles = stage(played_titles(log))
    audiences = player_titles.groupBy("game_name").agg(count("*").alias("audience"))
    eligible_titles = audiences.filter(col("audience") >= min_shared)
    # Assign ids in title order so they can serve as a tiebreaker.
    indexed_titles = with_global_rank(eligible_titles, ["game_name"], "id")
    block = expr(f"id DIV {TITLES_PER_BLOCK}")
    n_shards = ceil(
        F.sum("audience").over(Window.partitionBy(block)) / ENTRIES_PER_SHARD
    )
    titles = materialize(
        indexed_titles.withColumns({"block": block, "shards": n_shards})
    )

    def count_cooccurrences(tile: pa.Table) -> pa.Table:
        return kernels.count_tile_cooccurrences(tile, TITLES_PER_BLOCK, k, min_shared)

    pair_counts = (
        _build_tiles(join_lookup(player_titles, titles, "game_name", "audience"))
        .groupBy("left_block", "right_block", "shard")
        .applyInArrow(
            count_cooccurrences,
            "title_id bigint, other_id bigint, shared_players bigint",
        )
        .groupBy("title_id", "other_id")
        .agg(F.sum("shared_players").alias("shared_players"))
        .filter(col("shared_players") >= min_shared)
    )
    top_pairs = top_k_rows_per_group(
        pair_counts, ["title_id"], [desc("shared_players"), "other_id"], k
    )
    title_lookup = titles.selectExpr("id AS title_id", "game_name", "audience")
    other_lookup = titles.selectExpr(
        "id AS other_id", "game_name AS other_title", "audience AS others"
    )
    return (
        top_pairs.join(title_lookup, "title_id")
        .join(other_lookup, "other_id")
        .select(
            "game_name",
            "rank",
            "other_title",
            "shared_players",
            expr("shared_players / (audience + others - shared_players)").alias(
                "overlap"
            ),
        )
    )


def _build_tiles(player_titles: DataFrame) -> DataFrame:
    """Build one row per player and tile, with their titles in its ``left`` and ``right`` blocks.

    Each tile's players are hash-partitioned using the larger of its two blocks' shard counts.
    """
    # A player has at most one row per title, so one shuffle can serve the groupBy and the join.
    by_player = player_titles.repartition("user_id")
    player_blocks = by_player.groupBy("user_id", "block", "shards").agg(
        collect_list((col("id") % TITLES_PER_BLOCK).cast("smallint"))
    )
    left = player_blocks.toDF("user_id", "left_block", "left_shards", "left")
    right = player_blocks.toDF("user_id", "right_block", "right_shards", "right")
    n_shards = greatest("left_shards", "right_shards")
    return (
        left.join(right.hint("merge"), "user_id")
        .filter(col("left_block") <= col("right_block"))
        .select(
            "left_block",
            "right_block",
            n_shards.alias("shards"),
            pmod(xxhash64("user_id"), n_shards).alias("shard"),
            "left",
            "right",
        )
    )
