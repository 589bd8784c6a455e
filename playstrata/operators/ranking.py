"""Top-k, global ranks and running totals that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from playstrata.sources.workspace import materialize

Order = Sequence[Column | str]

# Each slice of a sorted table has at most 2**12 rows.
SLICE_BITS = 12


def top_k_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order`` with a 1-based ``rank``. Tasks emit at most ``k``."""
    return df.orderBy(*order).limit(k).withColumn("rank", report_rank(order))


def top_k_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_through`` (inclusive running total) and ``<column>_total`` (group total).

    A window over ``keys`` would put each group in one task. Instead, rows are sorted globally and
    split into small slices; a row's running total is its cumulative sum within the slice plus the
    sum of the group's preceding slices. ``keys`` must not be null, and ``order`` must have no ties.
    """
    # Range partition bounds are sampled, so materialize the sort before two branches read it.
    slice_id = shiftright(monotonically_increasing_id(), SLICE_BITS)
    sliced_df = materialize(df.orderBy(*keys, *order).withColumn("_slice", slice_id))
    if sliced_df.rdd.getNumPartitions() > 1:
        slice_keys = [*keys, "_slice"]
        row_window = Window.partitionBy(*slice_keys).orderBy(*order)
        offset_window = Window.partitionBy(*keys).orderBy("_slice")
        slice_sums = sliced_df.groupBy(*slice_keys).agg(
            *[F.sum(c).alias(c) for c in columns]
        )
        offsets = slice_sums.select(
            *slice_keys,
            *[
                (_cumulative_sum(c, offset_window) - col(c)).alias(f"_{c}_offset")
                for c in columns
            ],
            *[_partition_sum(c, offset_window).alias(f"{c}_total") for c in columns],
        )
        with_offsets = sliced_df.join(offsets.hint("shuffle_hash"), slice_keys)
    else:
        # Spark found the data small enough for one partition, so no further shuffle is needed.
        row_window = Window.partitionBy(*keys).orderBy(*order)
        with_offsets = sliced_df.coalesce(1).select(
            "*",
            *[lit(0).alias(f"_{c}_offset") for c in columns],
            *[_partition_sum(c, row_window).alias(f"{c}_total") for c in columns],
        )
    running_totals = {
        f"{c}_through": col(f"_{c}_offset") + _cumulative_sum(c, row_window)
        for c in columns
    }
    total_columns = [f"{column}_total" for column in columns]
    return with_offsets.withColumns(running_totals).select(
        *df.columns, *running_totals, *total_columns
    )


def with_global_rank(df: DataFrame, order: Order, name: str = "rank") -> DataFrame:
    """Add a 1-based global rank by ``order``, which must have no ties."""
    ranked_df = with_running_totals(
        df.withColumn("_rows", lit(1)), [], order, ["_rows"]
    )
    return ranked_df.select(*df.columns, col("_rows_through").alias(name))


def report_total(column: Column | str) -> Column:
    """Return a column's grand total over a small aggregated report, e.g. one row per persona."""
    return F.sum(column).over(Window.partitionBy())


def report_rank(order: Order) -> Column:
    """Return the 1-based rank within a small aggregated report."""
    return row_number().over(Window.orderBy(*order))


def _cumulative_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _partition_sum(column: str, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(column).over(unbounded_window)
