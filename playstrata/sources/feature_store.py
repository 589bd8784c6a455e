"""A persisted feature table that is updated incrementally without rereading the log.

Each user has one row holding their features and their purchased titles, which are used to
deduplicate purchases. Merged records are also stored to deduplicate redeliveries. Purchase-only
users are stored but excluded from reads until their first play. A merge upserts only the affected
users.

A seekable store is sorted by user and uses small Parquet pages, so a small batch reads only the
pages containing its users. A large batch touches most pages anyway, so it scans them and shuffles
only the rows that pass a Bloom filter of its keys. ``Backlog`` shares that scan across merges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from playstrata.operators import features
from playstrata.operators.joins import apply_bloom_filter, split_by_bloom_filter
from playstrata.operators.log import parse_feed
from playstrata.schema import COUNT_MEASURES, RECORD_SCHEMA, feature_columns
from playstrata.sources.files import join_path
from playstrata.sources.landing import LandingTable
from playstrata.sources.versions import (
    Version,
    VersionedFolder,
    latest_per_key,
    with_version,
)
from playstrata.sources.workspace import materialize, small_table, stage

TITLE_SCHEMA = "rank int, game_name string"

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}

# Maximum number of user IDs per batch to push down to the Parquet reader.
MAX_PUSHDOWN_USERS = 512


class FeatureStore:
    """Versioned store of player features for a fixed title vocabulary.

    ``seekable`` adds a sort to every write, so jobs that only run full scans can disable it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        titles: Sequence[str],
        seekable: bool = True,
    ):
        self.spark = spark
        self.titles = list(titles)
        self.seekable = seekable
        self._state = VersionedFolder(spark, join_path(path, "state"))
        self._layout = VersionedFolder(spark, join_path(path, "titles"))
        self._records = LandingTable(
            spark,
            join_path(path, "records"),
            RECORD_SCHEMA,
            "record_id",
            "received_date",
        )

    def exists(self) -> bool:
        """Return whether the store exists. Raises ``ValueError`` if its titles do not match."""
        if not self._state.versions():
            return False
        if self.stored_titles() != self.titles:
            raise ValueError(
                "the stored features are for other titles; use a new folder"
            )
        return True

    def stored_titles(self) -> list[str]:
        """Return the titles the store was created with, or an empty list if it does not exist."""
        if not self._state.versions():
            return []
        return features.titles_by_rank(self._layout.read(TITLE_SCHEMA))

    def create(self, log: DataFrame) -> None:
        """Create the store from a typed log, committing it as version 0."""
        if self._state.versions():
            raise FileExistsError(
                f"there already is a feature store at {self._state.path}"
            )
        with self._layout.commit(self._layout.next_number()) as path:
            titles_df = small_table(self.spark, enumerate(self.titles, 1), TITLE_SCHEMA)
            titles_df.coalesce(1).write.parquet(path)
        with self._state.commit(0) as path:
            play_totals_df = features.play_totals(log, self.titles)
            totals_df = play_totals_df.join(
                features.purchase_lists(log), "user_id", "full"
            )
            totals_df = features.with_purchase_count(totals_df)
            features_df = features.build_feature_rows(
                totals_df, len(self.titles), ["user_id", "purchased"]
            )
            self._write(with_version(features_df, 0), path)

    def merge(self, feed_df: DataFrame) -> None:
        """Parse raw feed rows and merge them with ``merge_records``."""
        self.merge_records(parse_feed(feed_df))

    def merge_records(
        self, records_df: DataFrame, among: DataFrame | None = None
    ) -> None:
        """Merge typed records atomically, skipping any that were already merged.

        If given, ``among`` is read instead of the store and must hold these users' stored rows.
        """
        version = self._state.next_number()
        if not version:
            raise RuntimeError(
                "the feature store must be created before records are merged"
            )
        new_df = self._records.insert(records_df, version).rows
        new_count = new_df.count()
        if not new_count:
            return
        stored_df = (
            self._rows().filter(_user_pushdown_filter(new_df))
            if among is None
            else among
        )
        existing_df = latest_per_key(
            apply_bloom_filter(stored_df, new_df, ["user_id"], new_count), ["user_id"]
        )
        updated_df = with_version(self._updated_rows(existing_df, new_df), version)

        kind, versions_to_compact = self._state.next_write()
        if versions_to_compact:
            updated_df = latest_per_key(
                self._rows(versions_to_compact).unionByName(updated_df), ["user_id"]
            )
        with self._state.commit(version, kind) as path:
            self._write(updated_df, path)

    def read(self) -> DataFrame:
        """Return the current features for every player."""
        return _players(self._current(self._rows()))

    def opening_stream(self) -> DataFrame:
        """Return a stream that emits the initial snapshot (version 0) once, with ``purchased``."""
        path = join_path(self._state.versions()[0].path, "users")
        return self.spark.readStream.schema(self._row_schema).parquet(path)

    @property
    def _row_schema(self) -> str:
        columns = [
            f"{name} {'bigint' if name in COUNT_MEASURES else 'double'}"
            for name in feature_columns(len(self.titles))
        ]
        return ", ".join(["user_id bigint", "purchased array<string>", *columns])

    def _rows(self, versions: Sequence[Version] | None = None) -> DataFrame:
        return self._state.read(self._row_schema, "users", versions=versions)

    def _current(self, df: DataFrame) -> DataFrame:
        has_changes = len(self._state.live_versions()) > 1
        return latest_per_key(df, ["user_id"]) if has_changes else df

    def _updated_rows(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        partial_totals = (
            existing_df,
            features.play_totals(new_df, self.titles),
            features.purchase_lists(new_df),
        )
        return features.merge_user_totals(
            features.union_totals(*partial_totals), len(self.titles)
        )

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write
        if self.seekable:
            writer = df.orderBy("user_id").write.options(**SMALL_PAGE_OPTIONS)
        writer.parquet(join_path(path, "users"))


class Backlog:
    """Typed records to merge in batches, with player features readable after each batch.

    Stored rows for the affected users are staged once, so batches avoid rescanning the store.
    ``resting`` holds the remaining players' features. Concurrent writes to the store are unsafe.
    """

    def __init__(self, store: FeatureStore, records_df: DataFrame):
        self._store = store
        self._records = records_df
        self._since = store._state.next_number()
        user_ids_df = materialize(records_df.select("user_id").distinct())
        active_df, inactive_df = split_by_bloom_filter(
            store._rows(), user_ids_df, ["user_id"]
        )
        self._set_aside = stage(active_df)
        self.resting = _players(store._current(inactive_df))

    def merge(self, condition: Column) -> None:
        """Merge the records matching ``condition`` into the store."""
        self._store.merge_records(self._records.filter(condition), among=self._rows())

    def read(self) -> DataFrame:
        """Return the current features for all players not in ``resting``."""
        return _players(latest_per_key(self._rows(), ["user_id"]))

    def _rows(self) -> DataFrame:
        new_versions = [
            v for v in self._store._state.live_versions() if v.number >= self._since
        ]
        # Filter by row version, since a compacted version also holds rows for inactive players.
        changed_df = self._store._rows(new_versions).filter(
            col("version") >= self._since
        )
        return self._set_aside.unionByName(changed_df)


def _players(df: DataFrame) -> DataFrame:
    return df.filter(features.has_played()).drop("purchased", "version")


def _user_pushdown_filter(records_df: DataFrame) -> Column:
    """Build a predicate that matches every user in the records and allows Parquet page skipping."""
    user_rows = (
        records_df.select("user_id").dropna().distinct().take(MAX_PUSHDOWN_USERS + 1)
    )
    if len(user_rows) > MAX_PUSHDOWN_USERS:
        return lit(True)
    # Use OR because the reader would reduce an IN list to its min/max range.
    return expr(
        " OR ".join(["false", *(f"user_id = {user_id}L" for (user_id,) in user_rows)])
    )
