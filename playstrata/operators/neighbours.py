"""Approximate nearest neighbour search for lookalike audience expansion.

Candidates are partitioned into cells around sampled pivots, and cells are subdivided until they
hold a few hundred points. Each seed descends the pivot tree through its nearest pivots and is
compared only with the candidates in the cells it reaches. Dense regions get more pivots, so cells
stay small under any distribution. The number of cells probed grows with the cell count, for a
total cost of ``n log n``.

There are at most about ``MAX_CELLS`` pivots, so every task holds a copy and assigns its rows to
cells without a shuffle. Nearby cells form a block, which one task searches. Each seed is shuffled
once to each of the few blocks that hold its cells, and each block returns ``k`` matches.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playstrata.functions import kernels
from playstrata.functions.numeric import deterministic_random
from playstrata.operators.joins import join_lookup
from playstrata.operators.ranking import top_k_rows_per_group
from playstrata.sources.workspace import materialize

DEFAULT_NEIGHBOURS = 5
PROBES_PER_DOUBLING = 5.0

# Beyond ``MAX_CELLS * CELL_SIZE`` distinct candidates, cell size grows instead of cell count.
CELL_SIZE = 256
MIN_CELLS = 32
MAX_CELLS = 1 << 17
MAX_FANOUT = 4096

CELLS_PER_BLOCK = 512
MIN_BLOCKS = 8

# Equal to the points per block, so replicating a block costs no more than shuffling its queries.
PROBES_PER_GROUP = CELLS_PER_BLOCK * CELL_SIZE


def nearest_neighbours(
    seeds: DataFrame,
    candidates: DataFrame,
    columns: Sequence[str],
    k: int = DEFAULT_NEIGHBOURS,
    probes_per_doubling: float = PROBES_PER_DOUBLING,
) -> DataFrame:
    """Find each seed's approximate ``k`` nearest candidates in ``columns``.

    Both inputs need ``user_id``, and candidates also need ``persona_id``. Results are ranked by
    exact distance, with ties broken by the lower id. Each seed probes ``probes_per_doubling``
    times ``log2(n_cells)`` cells; higher values improve recall.
    """
    point = array(*columns).cast("array<double>").alias("point")
    members = collect_list(struct("user_id", "persona_id")).over(
        Window.partitionBy(*columns)
    )
    # Among candidates with identical points, only the k lowest ids can appear in any result.
    index_points = materialize(
        top_k_rows_per_group(candidates, columns, ["user_id"], k)
        .withColumn("members", members)
        .filter(col("rank") == 1)
        .select(col("user_id").alias("lowest_id"), "members", point)
    )

    n_points = max(index_points.count(), 1)
    n_cells = min(max(n_points / CELL_SIZE, MIN_CELLS), MAX_CELLS)
    n_probes = max(math.ceil(probes_per_doubling * math.log2(n_cells)), k)
    block_size = min(math.ceil(n_cells / MIN_BLOCKS), CELLS_PER_BLOCK)
    levels = _build_pivot_levels(
        index_points, _pivot_sampling_rates(n_points, n_cells), block_size
    )

    # Upper-level cells are much larger, so fewer are needed to cover a seed's neighbourhood.
    beam_widths = [math.ceil(n_probes / 2)] * (len(levels) - 1) + [n_probes]
    queries = seeds.select(col("user_id").alias("seed"), point)
    matches = _search_blocks(
        materialize(queries.withColumn("cells", _nearest_cells(levels, beam_widths))),
        index_points.withColumn("cell", _nearest_cells(levels, [1] * len(levels))[0]),
        block_size,
        k,
    ).select("seed", "distance", inline("members"))
    return top_k_rows_per_group(matches, ["seed"], ["distance", "user_id"], k).select(
        col("seed").alias("user_id"),
        "rank",
        col("user_id").alias("lookalike_id"),
        col("persona_id").alias("lookalike_persona_id"),
        "distance",
    )


def _pivot_sampling_rates(n_points: int, n_cells: float) -> list[float]:
    """Return the fraction of points to sample as pivots at each tree level."""
    n_levels = math.ceil(math.log(n_cells, MAX_FANOUT))
    return [
        n_cells ** (level / n_levels) / n_points for level in range(1, n_levels + 1)
    ]


def _build_pivot_levels(
    index_points: DataFrame, rates: Sequence[float], block_size: int
) -> list[tuple]:
    """Return each level's pivots and their parent cells. A cell id is its pivot's row index."""
    keyed_points = index_points.select(
        deterministic_random("pivots", "point").alias("lot"), "point"
    )
    sample = keyed_points.filter(col("lot") < rates[-1]).toArrow().sort_by("lot")
    if not len(sample):
        return []
    points = np.stack(sample["point"].to_numpy())
    levels = []
    for rate in rates:
        # Each level's pivots are also pivots of the next level, so every cell has a child.
        pivots = points[: max(np.searchsorted(sample["lot"].to_numpy(), rate), 1)]
        pivots = _sort_into_blocks(pivots, block_size)
        levels.append(
            (pivots, kernels.search_pivot_tree(pivots, levels, [1] * len(levels))[:, 0])
        )
    return levels


def _sort_into_blocks(pivots: np.ndarray, block_size: int) -> np.ndarray:
    """Order nearby pivots into blocks by recursively bisecting along their principal axis."""
    if len(pivots) <= block_size:
        return pivots
    finite = np.nan_to_num(pivots.astype(np.float32)).astype(float)
    centred = finite - finite.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    split_index = math.ceil(len(pivots) / block_size) // 2 * block_size
    halves = np.split(pivots[np.argsort(centred @ principal_axis)], [split_index])
    return np.vstack([_sort_into_blocks(half, block_size) for half in halves])


def _nearest_cells(levels: Sequence[tuple], beam_widths: Sequence[int]) -> Column:
    """Find the cells nearest to ``point`` by beam search, with one beam width per tree level."""

    @arrow_udf("array<int>")
    def route(points: pa.Array) -> pa.Array:
        return kernels.nearest_cells(points, levels, beam_widths)

    # Mark the UDF nondeterministic, or Spark re-evaluates it for each filter inferred from a join.
    return route.asNondeterministic()("point")


def _search_blocks(
    queries: DataFrame, index_points: DataFrame, block_size: int, k: int
) -> DataFrame:
    """Return ``members`` and ``distance`` of the ``k`` nearest points per seed and block.

    Only the seed's ``cells`` are searched. Queries to a hot block are split into shards, and the
    block's points are replicated to each shard.
    """
    blocks_expr = f"array_distinct(transform(cells, cell -> cell div {block_size}))"
    block_queries = queries.selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    ).withColumn("cells", expr(f"filter(cells, cell -> cell div {block_size} = block)"))
    query_counts = materialize(
        block_queries.groupBy("block")
        .count()
        .withColumn("shards", ceil(col("count") / PROBES_PER_GROUP))
    )
    sharded_queries = join_lookup(
        block_queries, query_counts, "block", "count"
    ).withColumn("shard", pmod(xxhash64("seed"), "shards"))
    index_points = index_points.selectExpr("*", f"cell div {block_size} AS block")
    # Both sides share lineage, so alias the columns to avoid ambiguous references in the cogroup.
    replicated_points = join_lookup(
        index_points, query_counts, "block", "count"
    ).select(
        col("block").alias("home"),
        expr("explode(sequence(0L, shards - 1))").alias("copy"),
        col("point").alias("place"),
        "cell",
        "lowest_id",
        "members",
    )
    output_schema = StructType(
        [queries.schema["seed"], index_points.schema["members"]]
    ).add("distance", "double")
    return (
        sharded_queries.groupBy("block", "shard")
        .cogroup(replicated_points.groupBy("home", "copy"))
        .applyInArrow(
            lambda seeds, block: kernels.find_nearest_neighbours(seeds, block, k),
            output_schema,
        )
    )
