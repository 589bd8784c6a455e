"""Jobs that load the raw log and run data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playstrata.operators import log
from playstrata.schema import LOG_COLUMNS, PLAY
from playstrata.sources.files import join_path
from playstrata.sources.logs import select_valid_rows, parse_lines, require_valid_line
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.workspace import output_folder, write_table


def ingest_log_csv(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    na_values: Sequence[str] = (),
) -> DataFrame:
    """Ingest headerless CSV exports into a typed log table, quarantining malformed lines.

    Writes ``lines/table=log``, partitioned into plays, purchases and other rows, and
    ``lines/table=quarantine``, with the file name and text of each malformed line. Both are
    written in a single pass over the files. Empty lines are skipped. Returns the log.
    """
    is_valid = col("is_good")
    lines_df = parse_lines(InputTables(spark, data).csv_lines, na_values).select(
        when(is_valid, "log").otherwise("quarantine").alias("table"),
        when(is_valid, log.row_class()).otherwise("unreadable").alias("row_class"),
        "file_name",
        *[when(is_valid, col(name)).alias(name) for name in LOG_COLUMNS],
        when(~is_valid, col("line_text")).alias("line_text"),
    )
    path = join_path(output_folder(spark, output, "ingest_log_csv"), "lines")
    written_df = write_table(lines_df, path, partition_by=["table", "row_class"])
    return written_df.filter(col("table") == "log").select("file_name", *LOG_COLUMNS)


def read_log_csv(
    spark: SparkSession, data: Data, na_values: Sequence[str] = ()
) -> DataFrame:
    """Read the valid lines of headerless CSV exports as a typed log, without writing anything."""
    return select_valid_rows(
        require_valid_line(parse_lines(InputTables(spark, data).csv_lines, na_values))
    )


def normalize_log(spark: SparkSession, data: Data) -> DataFrame:
    """Rename the raw log's columns by position and drop the unused fifth column."""
    return log.name_raw_columns(InputTables(spark, data).raw_log).drop("extra")


def coerce_value(spark: SparkSession, data: Data) -> DataFrame:
    """Cast each log row's value to hours, defaulting to 0 for non-numeric values."""
    return InputTables(spark, data).log


def split_behavior(spark: SparkSession, data: Data, behavior: str = PLAY) -> DataFrame:
    """Filter the log to rows that exactly match ``behavior``."""
    return InputTables(spark, data).log.filter(col("behavior") == behavior)


def log_quality_report(spark: SparkSession, data: Data) -> DataFrame:
    """Count the raw rows that training would silently drop, coerce to zero or double-count."""
    return log.quality_report(InputTables(spark, data).raw_log)


def unsegmented_users(spark: SparkSession, data: Data) -> DataFrame:
    """List users with no plays, and therefore no persona, along with their purchases."""
    return log.users_without_plays(InputTables(spark, data).log)
