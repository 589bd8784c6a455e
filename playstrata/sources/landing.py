"""Idempotent ingestion from an at-least-once queue with arbitrarily late data.

A watermark would drop late rows, and deduplicating without one would keep every id in the state
store indefinitely. Instead, each batch is deduplicated against the landing table itself.
Duplicates share the same date, so only the date partitions that the batch touches are checked.

Producer timestamps can contain any year, including years outside Python's date range. Dates are
therefore handled as Spark-formatted strings.
"""

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playstrata.operators.joins import apply_bloom_filter
from playstrata.sources import files
from playstrata.sources.workspace import cached, read_parquet

# The default job commit also publishes completed tasks from an earlier killed job, duplicating rows
# that the retry could not see and wrote again. With algorithm v2, each task commits its own output.
COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class LandedBatch(NamedTuple):
    """The new rows inserted by a batch and the date partitions it touched."""

    rows: DataFrame
    days: list[str]

    def touched(self, day: str) -> Column:
        """Return a predicate that is true where column ``day`` is one of the batch's dates."""
        return col(day).isin([lit(date_str).cast("date") for date_str in self.days])


class LandingTable:
    """An append-only Parquet table, partitioned by date and deduplicated by key.

    ``prepare`` transforms incoming records into table rows. Its input is deduplicated and evenly
    distributed across tasks, regardless of the number of source files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        day: str,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.key = key
        self.day = day
        self.prepare = prepare

    def days(self) -> list[str]:
        """List the partition dates. Dates with four-digit years are in chronological order."""
        prefix = f"{self.day}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        return self._stored(self.days() if days is None else map(str, days)).drop(
            "batch"
        )

    def insert(self, batch_df: DataFrame, batch_id: int) -> LandedBatch:
        """Prepare and append rows with new keys, tagging them with ``batch_id``.

        Retrying after a failure appends only the missing rows and returns all rows of the batch,
        including those written by the failed attempt.
        """
        with cached(batch_df.distinct()) as deduped:
            counts = dict(
                deduped.groupBy(col(self.day).cast("string")).count().collect()
            )
            days = sorted(counts)
            attempted_days = self._note_attempt(batch_id, days)
            existing = apply_bloom_filter(
                self._stored(days), deduped, [self.key], sum(counts.values())
            )
            new_rows = self.prepare(deduped.join(existing, self.key, "left_anti"))
            tagged = new_rows.withColumn("batch", lit(batch_id).cast("bigint"))
            writer = tagged.hint("rebalance", self.day).write.options(**COMMIT_PER_TASK)
            writer.parquet(self.path, mode="append", partitionBy=self.day)
        rows = self._stored(attempted_days).filter(col("batch") == batch_id)
        return LandedBatch(rows.drop("batch"), attempted_days)

    def _note_attempt(self, batch_id: int, days: list[str]) -> list[str]:
        """Record the date range a batch is about to write and return the dates of all its attempts.

        A failed attempt may have written different rows to other partitions with the same batch id.
        """
        attempts_path = files.join_path(self.path, "_attempts", str(batch_id))
        recorded_ranges = files.list_names(self.spark, attempts_path)
        attempted_days = set(days)
        for date_range in recorded_ranges:
            first, last = date_range.split("_")
            attempted_days.update(day for day in self.days() if first <= day <= last)
        if days and (date_range := f"{days[0]}_{days[-1]}") not in recorded_ranges:
            files.create_marker(self.spark, files.join_path(attempts_path, date_range))
        return sorted(attempted_days)

    def _stored(self, days: Iterable[str]) -> DataFrame:
        existing_days = sorted(set(days) & set(self.days()))
        paths = [
            files.join_path(self.path, f"{self.day}={day}") for day in existing_days
        ]
        return read_parquet(
            self.spark, paths, f"{self.ddl}, batch bigint", basePath=self.path
        )
