"""Streaming drift detection with automatic model retraining and promotion."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playstrata.functions.numeric import deterministic_random
from playstrata.functions.times import week_start
from playstrata.model import SegmentationModel
from playstrata.operators import drift, features, scoring, training
from playstrata.operators.log import parse_feed
from playstrata.operators.training import DEFAULT_SETTINGS, TrainingSettings
from playstrata.schema import RECORD_SCHEMA, feature_columns
from playstrata.sources.feature_store import Backlog, FeatureStore
from playstrata.sources.files import join_path, list_names
from playstrata.sources.landing import LandingTable
from playstrata.sources.models import load_model, save_model
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.versions import KeyedTable, VersionedFolder
from playstrata.sources.workspace import (
    collect_small,
    materialize,
    output_folder,
    small_table,
)
from playstrata.streaming.pace import AVAILABLE_NOW, TriggerSettings

CHECK_SCHEMA = """
    check_no int, week_start date, records bigint, players bigint,
    mean_shift double, new_title_share double, retrained boolean,
    serving_score double, challenger_score double, promoted boolean
"""
DAILY_SCHEMA = "received_date date, records bigint"
TITLE_HOURS_SCHEMA = "game_name string, total_hours double"


class DriftCheck(NamedTuple):
    """A decision log row. ``records`` is the cumulative feed count through the end of the week."""

    check_no: int
    week_start: date
    records: int
    players: int
    mean_shift: float
    new_title_share: float
    retrained: bool = False
    serving_score: float | None = None
    challenger_score: float | None = None
    promoted: bool = False


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for drift checks, retraining and model promotion.

    A check scans every player, so it runs once per week and repeats only if the feed has since
    grown by ``recheck_growth``. Drift is detected if any feature's mean shifts by more than
    ``max_mean_shift`` standard deviations, or more than ``max_new_title_share`` of the top titles
    are new. Promotion requires improving holdout explained variance by at least ``min_gain``.
    """

    recheck_growth: float = 0.25
    max_mean_shift: float = 0.25
    max_new_title_share: float = 0.2
    holdout_share: float = 0.2
    min_gain: float = 0.005

    def is_due(
        self, last_check: DriftCheck | None, week: date, record_count: int
    ) -> bool:
        if last_check is None or week > last_check.week_start:
            return True
        return week == last_check.week_start and record_count > last_check.records * (
            1 + self.recheck_growth
        )

    def has_drifted(self, check: DriftCheck) -> bool:
        return (
            check.mean_shift > self.max_mean_shift
            or check.new_title_share > self.max_new_title_share
        )


DEFAULT_POLICY = DriftPolicy()


def retrain_on_drift(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    policy: DriftPolicy = DEFAULT_POLICY,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the feed, retrain on drift, and promote the new model if it scores better.

    Drift is checked as of each week in which records arrived. The log is aggregated for the model's
    titles and the most played ones, and feed records are merged in incrementally. The log is
    rescanned only if retraining needs an additional title. Results for players with no records in
    a micro-batch are reused across that batch's weekly checks.

    On drift, a challenger is trained from scratch, excluding a holdout set of players. Both models
    are evaluated on the holdout set using the union of their titles. A winning challenger is refit
    on all players before promotion. ``serving`` always holds the current model, initially the
    input one, and ``challengers`` stores the model from every retraining. Returns the decision
    log, stored in ``checks``.
    """
    tables = InputTables(spark, data)
    output = output_folder(spark, output, "retrain_on_drift")
    monitor = _DriftMonitor(tables, output, policy, settings)
    monitor.publish()
    records_df = parse_feed(tables.feed_stream(pace.files_per_batch))
    pace.run(records_df.writeStream.foreachBatch(monitor.take_batch), output)
    return monitor.checks.read()


class _DriftMonitor:
    """State for ``retrain_on_drift``. A check is committed once written to the decision log."""

    def __init__(
        self,
        tables: InputTables,
        output: str,
        policy: DriftPolicy,
        settings: TrainingSettings,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.output = output
        self.policy = policy
        self.settings = settings
        self.records = LandingTable(
            self.spark,
            join_path(output, "records"),
            RECORD_SCHEMA,
            "record_id",
            "received_date",
        )
        self.checks = KeyedTable(
            self.spark, join_path(output, "checks"), CHECK_SCHEMA, ["check_no"]
        )
        self.daily = KeyedTable(
            self.spark, join_path(output, "daily"), DAILY_SCHEMA, ["received_date"]
        )
        self.store: FeatureStore | None = None
        # Daily counts of records received, and of records known to be in the feature store.
        self.arrived: dict[date, int] = {}
        self.merged: dict[date, int] = {}
        # Cached across the checks in a micro-batch: the unmerged records, and the baseline
        # z-score sums for inactive players (those with no unmerged records).
        self.backlog: Backlog | None = None
        self.resting_sums: list[float] = []
        history = sorted(
            map(DriftCheck._make, collect_small(self.checks.read(), "the decision log"))
        )
        self.last_check = history[-1] if history else None
        self.serving = self._latest_model(
            [check for check in history if check.promoted]
        )
        # Measure drift against the last trained model, even if it was not promoted. Otherwise
        # the same drift would trigger the same unsuccessful retraining at every check.
        self.baseline = self._latest_model(
            [check for check in history if check.retrained]
        )

    def publish(self) -> None:
        """Sync the saved ``serving`` model with the decision log."""
        path = join_path(self.output, "serving")
        is_published = bool(VersionedFolder(self.spark, path).versions())
        if not is_published or load_model(self.spark, path) != self.serving:
            save_model(self.spark, self.serving, path)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        inserted = self.records.insert(batch_df, batch_id)
        counts_df = inserted.rows.groupBy("received_date").agg(
            F.count("*").alias("records")
        )
        self.daily.add(counts_df, batch_id, within=inserted.touched("received_date"))
        self.arrived = daily_counts = dict(self.daily.read().collect())
        self.backlog = None
        for week in sorted(set(map(week_start, daily_counts))):
            counts_to_date = {
                day: count
                for day, count in daily_counts.items()
                if week_start(day) <= week
            }
            if self.policy.is_due(self.last_check, week, sum(counts_to_date.values())):
                self._check(week, counts_to_date)

    def _check(self, week: date, daily_counts: dict[date, int]) -> None:
        titles = self._top_titles(self.records.read(daily_counts))
        eval_titles = list(dict.fromkeys([*titles, *self.serving.top_games]))
        self._merge(daily_counts, self.baseline.top_games, spare=eval_titles)
        player_count, mean_shift = self._mean_shift()

        new_title_share = len(set(titles) - set(self.baseline.top_games)) / max(
            len(titles), 1
        )
        check_no = self.last_check.check_no + 1 if self.last_check else 1
        check = DriftCheck(
            check_no,
            week,
            sum(daily_counts.values()),
            player_count,
            mean_shift,
            new_title_share,
        )
        if self.policy.has_drifted(check):
            self._merge(daily_counts, eval_titles)
            check, self.baseline = self._challenge(check, titles, eval_titles)
            save_model(self.spark, self.baseline, self._challenger_path(check))
            self.resting_sums = []

        self.checks.upsert(small_table(self.spark, [check], CHECK_SCHEMA).coalesce(1))
        self.last_check = check
        if check.promoted:
            self.serving = self.baseline
            self.publish()

    def _mean_shift(self) -> tuple[int, float]:
        active_df, inactive_df = self._players(self.baseline.top_games)
        self.resting_sums = self.resting_sums or drift.z_score_sums(
            inactive_df, self.baseline
        )
        return drift.largest_mean_shift(active_df, self.baseline, self.resting_sums)

    def _challenge(
        self, check: DriftCheck, titles: list[str], eval_titles: list[str]
    ) -> tuple[DriftCheck, SegmentationModel]:
        active_df, inactive_df = self._players(eval_titles)
        players_df = materialize(inactive_df.union(active_df))
        features_df = players_df.select("user_id", *feature_columns(len(titles)))
        is_holdout = (
            deterministic_random("holdout", "user_id") < self.policy.holdout_share
        )
        challenger = training.fit_features(
            features_df.filter(~is_holdout), titles, self.settings
        ).model

        models = {"serving": self.serving, "challenger": challenger}
        serving_score, challenger_score = drift.variance_explained(
            scoring.label_features_by_model(
                players_df.filter(is_holdout), eval_titles, models
            ),
            [f"{name}_persona_id" for name in models],
            feature_columns(len(eval_titles)),
        )
        check = check._replace(
            retrained=True,
            serving_score=serving_score,
            challenger_score=challenger_score,
            promoted=challenger_score >= serving_score + self.policy.min_gain,
        )
        if check.promoted:
            challenger = training.fit_features(features_df, titles, self.settings).model
        return check, challenger

    def _players(self, titles: Sequence[str]) -> list[DataFrame]:
        """Return features for ``titles``, split into the backlog's active and inactive players."""
        player_dfs = self.backlog.read(), self.backlog.resting
        return [
            features.select_title_features(df, self.store.titles, titles)
            for df in player_dfs
        ]

    def _merge(
        self,
        daily_counts: dict[date, int],
        titles: Sequence[str],
        spare: Sequence[str] = (),
    ) -> None:
        """Ensure ``store`` covers ``titles`` and merge records for the days in ``daily_counts``."""
        if self.store is None or not set(titles) <= set(self.store.titles):
            self.store, self.merged, self.backlog = (
                self._store_with(titles, spare),
                {},
                None,
            )
        if self.backlog is None:
            self.backlog = Backlog(
                self.store, self.records.read(self._grown(self.arrived))
            )
            self.resting_sums = []
        if changed_dates := [
            lit(str(day)).cast("date") for day in self._grown(daily_counts)
        ]:
            self.backlog.merge(col("received_date").isin(changed_dates))
        self.merged = daily_counts

    def _grown(self, daily_counts: dict[date, int]) -> list[date]:
        return [
            day for day, count in daily_counts.items() if self.merged.get(day) != count
        ]

    def _store_with(self, titles: Sequence[str], spare: Sequence[str]) -> FeatureStore:
        """Find a store covering ``titles``, or build one from the log that includes ``spare``."""
        folder = join_path(self.output, "features")
        for name in list_names(self.spark, folder):
            stored_titles = FeatureStore(
                self.spark, join_path(folder, name), titles
            ).stored_titles()
            if set(titles) <= set(stored_titles):
                return FeatureStore(
                    self.spark, join_path(folder, name), stored_titles, seekable=False
                )
        titles = list(dict.fromkeys([*titles, *spare]))
        name = hashlib.sha256(json.dumps(titles).encode()).hexdigest()[:16]
        store = FeatureStore(
            self.spark, join_path(folder, name), titles, seekable=False
        )
        store.create(self.tables.log)
        return store

    def _top_titles(self, records_df: DataFrame) -> list[str]:
        path = join_path(self.output, "log_title_hours")
        log_totals = KeyedTable(self.spark, path, TITLE_HOURS_SCHEMA, ["game_name"])
        if not log_totals.exists():
            log_totals.upsert(features.game_totals(self.tables.log))
        combined_df = log_totals.read().union(features.game_totals(records_df))
        totals_df = combined_df.groupBy("game_name").agg(
            F.sum("total_hours").alias("total_hours")
        )
        return features.titles_by_rank(
            features.rank_titles(totals_df, self.settings.n_top_games)
        )

    def _latest_model(self, checks: list[DriftCheck]) -> SegmentationModel:
        if not checks:
            return self.tables.model
        return load_model(self.spark, self._challenger_path(checks[-1]))

    def _challenger_path(self, check: DriftCheck) -> str:
        return join_path(self.output, "challengers", f"check-{check.check_no}")
