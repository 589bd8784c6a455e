"""Versioned Parquet storage for models and for tables updated by streaming jobs.

Each version is written to its own folder and becomes visible once its commit marker is created in
``_commits``. A failed writer leaves an uncommitted folder, which readers ignore. Each table
supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from playstrata.operators.joins import apply_bloom_filter
from playstrata.sources import files
from playstrata.sources.workspace import read_parquet

COMMITS_FOLDER = "_commits"

# A version is a full snapshot, the merged deltas since the last snapshot, or a single delta.
FULL = "full"
MERGED = "merged"
CHANGES = "changes"

# Readers merge at most this many versions. At the limit, the next write compacts the deltas.
MAX_LIVE_VERSIONS = 16

# The full table is rewritten only once the deltas reach this fraction of the snapshot's byte size.
COMPACTION_THRESHOLD = 0.5


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class WritePlan(NamedTuple):
    """The kind of the next version and the existing versions to compact into it."""

    kind: str
    absorbs: list[Version]


class VersionedFolder:
    """A folder of versions, each either a full snapshot or a delta."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        """List all committed versions, oldest first."""
        committed = []
        for name in files.list_names(
            self.spark, files.join_path(self.path, COMMITS_FOLDER)
        ):
            number, kind, _ = name.split("-")
            committed.append(
                Version(int(number), kind, files.join_path(self.path, name))
            )
        return committed

    def live_versions(self) -> list[Version]:
        """List the latest snapshot and its deltas, excluding superseded versions."""
        live = []
        for version in self.versions():
            live = {FULL: [], MERGED: live[:1], CHANGES: live}[version.kind] + [version]
        return live

    def next_number(self) -> int:
        versions = self.versions()
        return versions[-1].number + 1 if versions else 0

    def next_write(self) -> WritePlan:
        live = self.live_versions()
        if len(live) < MAX_LIVE_VERSIONS:
            return WritePlan(CHANGES if live else FULL, [])
        snapshot_size, *delta_sizes = (
            files.size(self.spark, version.path) for version in live
        )
        needs_full_rewrite = sum(delta_sizes) >= COMPACTION_THRESHOLD * snapshot_size
        return (
            WritePlan(FULL, live) if needs_full_rewrite else WritePlan(MERGED, live[1:])
        )

    def read(
        self, ddl: str, *part: str, versions: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read subfolder ``part`` of the given or live versions, with the ``version`` column."""
        versions = self.live_versions() if versions is None else versions
        paths = [files.join_path(version.path, *part) for version in versions]
        return read_parquet(self.spark, paths, f"{ddl}, version bigint")

    @contextmanager
    def commit(self, number: int, kind: str = FULL) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block succeeds."""
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex}"
        yield files.join_path(self.path, name)
        files.create_marker(
            self.spark, files.join_path(self.path, COMMITS_FOLDER, name)
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts are written as deltas."""

    def __init__(self, spark: SparkSession, path: str, ddl: str, keys: Sequence[str]):
        self.folder = VersionedFolder(spark, path)
        self.ddl = ddl
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.folder.versions())

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Atomically insert or replace rows by key.

        An already committed ``version`` is skipped, so replaying a micro-batch is idempotent.
        """
        next_version = self.folder.next_number()
        version = next_version if version is None else version
        if version < next_version:
            return
        rows = with_version(rows.to(StructType.fromDDL(self.ddl)), version)
        kind, versions_to_compact = self.folder.next_write()
        if versions_to_compact:
            existing = self.folder.read(self.ddl, versions=versions_to_compact)
            rows = latest_per_key(existing.unionByName(rows), self.keys)
        with self.folder.commit(version, kind) as path:
            rows.write.parquet(path)

    def add(self, increments: DataFrame, version: int, within: Column) -> None:
        """Add ``increments`` to existing rows and insert new keys, once per ``version``.

        ``within`` is a key-column predicate that prunes the scan. All ``increments`` must match it.
        """
        existing = self.read(covering=increments).filter(within)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        self.upsert(
            existing.unionByName(increments).groupBy(*self.keys).agg(*sums), version
        )

    def read(self, covering: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally Bloom-filtered to roughly the keys in ``covering``."""
        rows = self.folder.read(self.ddl)
        if covering is not None:
            rows = apply_bloom_filter(rows, covering, self.keys)
        return latest_per_key(rows, self.keys).drop("version")


def with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn("version", lit(version).cast("bigint"))


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` per key. Keys are unique within a live version."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc("version")))
    return rows.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")
