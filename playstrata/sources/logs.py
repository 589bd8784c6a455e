"""Readers for activity logs: headerless CSV exports, raw Parquet and ingested tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_csv,
    lit,
    replace,
    url_decode,
    when,
)

from playstrata.operators.log import hours, parse_log
from playstrata.schema import LINE_SCHEMA, LOG_COLUMNS, RAW_LOG_COLUMNS
from playstrata.sources import files
from playstrata.sources.workspace import stage

logger = logging.getLogger(__name__)

CSV_SCHEMA = (
    "user_id string, game_name string, behavior string, value string, extra string"
)

# Quotes are escaped by doubling. No other character is special, including backslash and NUL.
CSV_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's CSV parser accepts unterminated quotes, so each line's structure is validated first.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
FIVE_FIELDS_PATTERN = rf"\A{_FIELD}(?:,{_FIELD}){{4}}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed log from CSV files, a raw five-column table or an ingested table.

    Malformed CSV lines are counted and dropped; only the ingest job quarantines them.
    """
    return parse_log(read_raw_log(spark, path))


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the five log columns from Parquet or valid CSV lines, preserving the raw values."""
    if files.is_parquet(spark, path):
        df = spark.read.parquet(path)
        is_unparsed = "line_text" in df.columns and "behavior" not in df.columns
        return load_valid_lines(df) if is_unparsed else df
    return load_valid_lines(read_lines(spark, path))


def load_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines once into a staged raw log, and log the loaded and dropped counts.

    Raises ``ValueError`` if the input is non-empty but has no valid lines.
    """
    observation = Observation()
    observed = lines.observe(observation, count("*").alias("lines"))
    raw_log = stage(parse_lines(observed).filter("is_good").select(*RAW_LOG_COLUMNS))
    loaded_count = raw_log.count()
    if not loaded_count:
        require_valid_line(parse_lines(lines))
    dropped_count = observation.get.get("lines", 0) - loaded_count
    level = logging.WARNING if dropped_count else logging.INFO
    logger.log(
        level, "loaded %d log lines and left out %d", loaded_count, dropped_count
    )
    return raw_log


def require_valid_line(parsed: DataFrame) -> DataFrame:
    """Raise if non-empty input has no valid lines, so it is not mistaken for an empty log."""
    if parsed.filter("is_good").isEmpty() and not parsed.isEmpty():
        raise ValueError(
            f"no line of the log has the five fields {', '.join(RAW_LOG_COLUMNS)}"
        )
    return parsed


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from CSV files or a Parquet archive of their lines.

    Raises ``FileNotFoundError`` if the path does not exist.
    """
    if files.is_parquet(spark, path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return (
        spark.read.text(path).select(file_name, "value").toDF("file_name", "line_text")
    )


def parse_lines(lines: DataFrame, na_values: Sequence[str] = ()) -> DataFrame:
    """Parse each non-empty line, adding the log columns, ``hours`` and ``is_good``.

    A valid line has five fields, no unterminated quote, and an empty or 64-bit integer user id.
    Empty fields and values in ``na_values`` become null. All other text is preserved as is.
    """
    text = col("line_text")
    fields = when(
        text.rlike(FIVE_FIELDS_PATTERN), from_csv(text, CSV_SCHEMA, CSV_DIALECT)
    )
    # The explode blocks predicate pushdown, so downstream filters do not parse the line again.
    parsed = lines.filter(text != "").withColumn("fields", explode(array(fields)))

    raw_user_id, title, behavior, value, extra = (
        when(~col("fields")[name].isin("", *na_values), col("fields")[name])
        for name in RAW_LOG_COLUMNS
    )
    user_id = when(raw_user_id.rlike(INTEGER_PATTERN), raw_user_id.try_cast("bigint"))
    return parsed.select(
        *lines.columns,
        (
            col("fields").isNotNull() & (raw_user_id.isNull() | user_id.isNotNull())
        ).alias("is_good"),
        user_id.alias("user_id"),
        title.alias("game_name"),
        behavior.alias("behavior"),
        value.alias("value"),
        extra.alias("extra"),
        hours(value).alias("hours"),
    )


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Select the typed log columns from the valid parsed lines."""
    return parsed.filter("is_good").select(*LOG_COLUMNS)
