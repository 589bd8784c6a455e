"""Exact medians for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory, and with
four personas a group is a large fraction of all players. Here duplicate values are counted on the
map side, and the median is derived from running totals distributed evenly across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from playstrata.functions import formulas
from playstrata.operators.ranking import with_running_totals
from playstrata.sources.workspace import materialize

SUMMARY_STATS = ("median", "mean", "total", "largest")


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, the column's ``position`` and its ``value``."""
    values = formulas.array_expr(f"double({column})" for column in columns)
    return df.selectExpr(*keys, f"posexplode({values}) AS (position, value)")


def weighted_median(weight_col: str) -> Column:
    """Build an aggregate for the median of ``value``, given running totals of ``weight_col``.

    Each value covers the range from ``cumulative - weight`` to ``cumulative`` in the sorted group.
    The midpoint falls inside one range, or on the boundary of two, whose values are then averaged.
    """
    weight, cumulative, total = (
        col(weight_col + suffix) for suffix in ("", "_through", "_total")
    )
    spans_midpoint = (
        (weight > 0) & (2 * (cumulative - weight) <= total) & (total <= 2 * cumulative)
    )
    return avg(when(spans_midpoint, col("value")))


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the row count (``rows``) and ``SUMMARY_STATS`` of a non-null column per group."""
    value_counts = df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("copies")
    )
    return (
        with_running_totals(value_counts, keys, ["value"], ["copies"])
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("rows"),
            weighted_median("copies").alias("median"),
            F.sum(col("value") * col("copies")).alias("total"),
            F.max("value").alias("largest"),
        )
        .withColumn("mean", col("total") / col("rows"))
    )


def summarize_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``summarize`` to several columns in one pass.

    Each group gets ``rows`` and, under each column's name, a struct of its ``SUMMARY_STATS``.
    """
    # The values become shuffle keys, so a task retry must not recompute and round them differently.
    materialized = materialize(df.select(*keys, *columns))
    stats = summarize(
        unpivot_columns(materialized, keys, columns), [*keys, "position"], "value"
    )

    def build_stats_struct(position: int) -> Column:
        fields = [
            f"max(if(position = {position}, {name}, NULL)) AS {name}"
            for name in SUMMARY_STATS
        ]
        return expr(f"struct({', '.join(fields)})")

    return stats.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        *[
            build_stats_struct(position).alias(column)
            for position, column in enumerate(columns)
        ],
    )
