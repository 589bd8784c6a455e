"""Parse raw log rows and classify them as plays or purchases.

The typed log has ``user_id``, ``game_name``, ``behavior`` and ``hours``. Rows with a null user or
title are kept: a play without a user still counts towards its title, and vice versa.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from playstrata.functions.formulas import finite_or_zero
from playstrata.functions.numeric import parse_double
from playstrata.functions.times import log_date, received_date
from playstrata.schema import LOG_COLUMNS, PLAY, PURCHASE, RAW_LOG_COLUMNS


def is_play() -> Column:
    return col("behavior") == PLAY


def is_purchase() -> Column:
    return col("behavior") == PURCHASE


def has_user() -> Column:
    return col("user_id").isNotNull()


def has_title() -> Column:
    return col("game_name").isNotNull()


def row_class() -> Column:
    """Classify a row as ``play``, ``purchase``, or ``other`` for any other value or null."""
    return when(is_play() | is_purchase(), col("behavior")).otherwise("other")


def hours(value: Column) -> Column:
    """Parse ``value`` as a double, defaulting to 0 so that rows with invalid values still count."""
    return coalesce(parse_double(value.cast("string")), lit(0.0))


def name_raw_columns(raw_log: DataFrame) -> DataFrame:
    """Name a raw log's five columns by position. Raise ``ValueError`` on any other column count."""
    if len(raw_log.columns) != len(RAW_LOG_COLUMNS):
        raise ValueError(
            f"a raw log has the five columns {', '.join(RAW_LOG_COLUMNS)}; "
            f"this one has {len(raw_log.columns)}"
        )
    return raw_log.toDF(*RAW_LOG_COLUMNS)


def parse_log(raw_log: DataFrame) -> DataFrame:
    """Parse a raw five-column log into a typed log, keeping all rows. Also accepts a typed log."""
    if (
        set(LOG_COLUMNS) <= set(raw_log.columns)
        and ("hours", "double") in raw_log.dtypes
    ):
        return raw_log.select(*LOG_COLUMNS).withColumn(
            "hours", expr(finite_or_zero("hours"))
        )
    return name_raw_columns(raw_log).select(
        "user_id", "game_name", "behavior", hours(col("value")).alias("hours")
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse a batch or streaming feed into typed log rows with their record id and dates."""
    return feed.select(
        "record_id",
        "user_id",
        "game_name",
        "behavior",
        hours(col("value")).alias("hours"),
        log_date().alias("log_date"),
        received_date().alias("received_date"),
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Apply ``parse_feed`` and drop the duplicate rows left by redelivered records."""
    return parse_feed(feed).distinct()


def append_records(log: DataFrame, records: DataFrame) -> DataFrame:
    """Append parsed feed records to a typed log."""
    return log.unionByName(records.select(*LOG_COLUMNS))


def purchased_titles(log: DataFrame) -> DataFrame:
    """Return each user's distinct purchased titles."""
    return _distinct_user_titles(log.filter(is_purchase()))


def played_titles(log: DataFrame) -> DataFrame:
    """Return each user's distinct played titles."""
    return _distinct_user_titles(log.filter(is_play()))


def build_user_libraries(log: DataFrame) -> DataFrame:
    """Return one row per user and played or purchased title. Null users are grouped together.

    ``is_started`` is true if any play lasted more than 0 hours.
    """
    return (
        log.filter((is_play() | is_purchase()) & has_title())
        .withColumn("hours", when(is_play(), col("hours")).otherwise(0.0))
        .groupBy("user_id", "game_name")
        .agg(
            F.max(is_purchase()).alias("is_purchased"),
            F.max(col("hours") > 0).alias("is_started"),
            count_if(is_play()).alias("plays"),
            F.sum("hours").alias("hours"),
        )
    )


def quality_report(raw_log: DataFrame) -> DataFrame:
    """Count the rows that training would drop, treat as zero or double-count, per row class."""
    distinct_rows = (
        name_raw_columns(raw_log)
        .groupBy(*RAW_LOG_COLUMNS)
        .agg(count("*").alias("copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return (
        distinct_rows.withColumn("number", parse_double(col("value").cast("string")))
        .groupBy(row_class().alias("row_class"))
        .agg(
            F.sum("copies").alias("log_rows"),
            count_rows_where(~has_user()).alias("null_users"),
            count_rows_where(~has_title()).alias("null_titles"),
            count_rows_where(col("number").isNull()).alias("junk_values"),
            count_rows_where(col("number") < 0).alias("negative_values"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )


def users_without_plays(log: DataFrame) -> DataFrame:
    """Summarize the log activity of users with no plays, who get no features or persona."""
    per_purchased_title = (
        log.filter(has_user())
        .groupBy("user_id", when(is_purchase(), col("game_name")).alias("purchased"))
        .agg(
            count("*").alias("rows"),
            count_if(is_play()).alias("plays"),
            count_if(is_purchase()).alias("purchases"),
        )
    )
    return (
        per_purchased_title.groupBy("user_id")
        .agg(
            F.sum("rows").alias("log_rows"),
            count("purchased").alias("games_purchased"),
            F.sum(col("rows") - col("purchases")).alias("ignored_rows"),
            F.sum("plays").alias("plays"),
        )
        .filter(col("plays") == 0)
        .drop("plays")
    )


def _distinct_user_titles(df: DataFrame) -> DataFrame:
    return df.filter(has_user() & has_title()).select("user_id", "game_name").distinct()
