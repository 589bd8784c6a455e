"""Range partitioning and distributed cumulative sums over a global sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_set,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

RANGES_PER_PARTITION = 8
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 8


class RangePartitioner:
    """Splits a sort key into contiguous ranges with roughly equal row counts.

    Boundaries are computed from a bounded sample and embedded in the plan as a literal, so range
    assignment is deterministic across tasks and retries. No range is empty unless the input is.
    """

    def __init__(self, df: DataFrame, key: Column):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = SAMPLES_PER_RANGE * min(
            RANGES_PER_PARTITION * num_partitions, MAX_RANGES
        )
        keys = df.select(key.alias("key"))
        sampled_keys = keys.sample(min(sample_size / max(keys.count(), 1), 1.0), seed=0)
        boundaries = F.filter(
            sort_array(collect_set("key")),
            lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0,
        )
        num_boundaries, boundaries_json = sampled_keys.agg(
            F.size(boundaries), to_json(boundaries)
        ).first()
        self.count = num_boundaries + 1
        self._starts = from_json(
            lit(boundaries_json), ArrayType(keys.schema["key"].dataType)
        )

    def of(self, key: Column) -> Column:
        """Return the zero-based range index for ``key`` using binary search."""
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            reached_boundary = get(self._starts, index + step - 1) <= key
            return when(reached_boundary, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)


def with_positions(
    df: DataFrame, order_by: Sequence[str], size: Column, ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the cumulative ``size`` of all preceding rows when sorted by ``order_by``.

    Pass wide tie-breaker columns in ``ties``. The ``order_by`` columns are scanned three times, so
    the input should be staged. Full rows are shuffled once, and only the per-range totals (at most
    ``MAX_RANGES``) are processed in a single task.
    """
    key = struct(*order_by)
    ranged_df = df.withColumn("range_id", RangePartitioner(df, key).of(key))
    preceding_ranges = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("range_id")
        .orderBy(*order_by, *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = ranged_df.groupBy("range_id").agg(F.sum(size).alias("total"))
    offsets = offsets.select(
        "range_id", F.sum("total").over(preceding_ranges).alias("range_start")
    )
    position = zeroifnull("range_start") + zeroifnull(F.sum(size).over(preceding_rows))
    return ranged_df.join(broadcast(offsets), "range_id", "left").select(
        *df.columns, position.alias("position")
    )
