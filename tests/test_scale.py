"""Operators that keep partitions balanced under key skew."""

import math
import statistics

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id
from playstrata.functions.numeric import log2_bucket, round_half_even
from playstrata.operators import joins, medians, ranking
from playstrata.plans.context import JobContext
from playstrata.sources.workspace import small_table
from tests.helpers import assert_same_rows, changed_settings, physical_plan


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_distributes_hot_and_null_keys_across_partitions(spark, as_if_large, how):
    skewed_df = spark.range(0, 90_000, numPartitions=64).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        skewed_df.dropna().groupBy("key").count().withColumn("label", col("key") % 7)
    )

    joined_df = joins.join_lookup(skewed_df, lookup_df, "key", "count", how)

    assert joined_df.count() == (90_000 if how == "left" else 60_000)
    assert joined_df.filter("NOT (label <=> key % 7)").isEmpty()
    assert largest_task_share(joined_df) < 0.3


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    df = spark.range(100)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        for width, is_shuffled in ((10, False), (1000, True)):
            lookup_df = df.select(
                "id", lit("x" * width).alias("text"), lit(1).alias("n")
            )
            plan = physical_plan(joins.join_lookup(df, lookup_df, "id", "n"))
            assert ("SortMergeJoin" in plan) == is_shuffled


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 100)
    filtered_df = joins.apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"]
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert 1000 < filtered_df.count() < 10_000
    assert "hashpartitioning(id" not in physical_plan(filtered_df)


def test_bloom_filter_split_preserves_rows_and_scales_with_batch_size(spark):
    for step in (1000, 10):
        candidates_df, unmatched_df = joins.split_by_bloom_filter(
            spark.range(100_000), spark.range(0, 100_000, step), ["id"]
        )
        assert unmatched_df.filter(f"id % {step} = 0").isEmpty()
        assert candidates_df.count() + unmatched_df.count() == 100_000
        assert candidates_df.count() - 100_000 / step < 2000


def test_global_rank_is_distributed_across_partitions(spark, as_if_large):
    ranked_df = ranking.with_global_rank(spark.range(50_000), [desc("id")])
    assert ranked_df.filter("rank + id <> 50000").isEmpty()
    assert largest_task_share(ranked_df.filter("rank > 0")) < 0.3


@hypothesis.settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.given(
    groups=st.lists(
        st.lists(
            st.floats(-1e9, 1e9) | st.sampled_from([0.0, -0.0, 1.0]),
            min_size=1,
            max_size=40,
        ),
        min_size=5,
        max_size=12,
    )
)
def test_medians_are_exact(spark, as_if_large, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    summary_df = medians.summarize(
        small_table(spark, rows, "key int, x double"), ["key"], "x"
    )
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]
    assert_same_rows(summary_df.select("key", "rows", "median").collect(), expected)


def test_labelling_prunes_scan_and_shuffles_only_aggregates(spark, sample_data):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(JobContext(spark, sample_data).players)
    assert "EqualTo(behavior,play)" in plan and "EqualTo(behavior,purchase)" in plan
    assert "extra" not in plan and "Python" not in plan and "Broadcast" not in plan
    lines = plan.splitlines()
    shuffle_inputs = [
        next_line for line, next_line in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 3 and all(
        "HashAggregate" in line for line in shuffle_inputs
    )


def test_log2_bucket_is_exact_at_power_of_two_boundaries(spark):
    cases = [(-5.0, 0), (0.0, 0)]
    for exponent in range(0, 1024, 3):
        cases += [
            (math.nextafter(2.0**exponent, 0), exponent),
            (2.0**exponent, exponent + 1),
        ]
    df = small_table(spark, cases, "x double, band int")
    assert df.filter(~log2_bucket(col("x")).eqNullSafe(col("band"))).isEmpty()


def test_rounds_ties_to_even(spark):
    df = small_table(spark, zip([2.25, 2.75, -0.25, 0.26]), "x double")
    actual = [value for (value,) in df.select(round_half_even(col("x"), 1)).collect()]
    assert actual == [2.2, 2.8, -0.2, 0.3]
