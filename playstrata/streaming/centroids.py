"""Incremental centroid updates from scoring requests, without retraining the model."""

from datetime import date
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc_nulls_last

from playstrata.functions.times import received_date, week_start
from playstrata.model import SegmentationModel
from playstrata.operators import profiles, scoring
from playstrata.operators.requests import validate_requests
from playstrata.sources.files import join_path
from playstrata.sources.landing import LandingTable
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.versions import KeyedTable
from playstrata.sources.workspace import output_folder, small_table
from playstrata.streaming.pace import AVAILABLE_NOW, TriggerSettings

WEEKLY_SCHEMA = (
    "week_start date, raw_cluster int, centroid array<double>, weight bigint"
)
RESULT_SCHEMA = "raw_cluster int, component int, coordinate double, weight bigint"


class WeightedCentroid(NamedTuple):
    centroid: list[float]
    weight: int


def stream_adapt_centroids(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the model's centroids from valid requests, grouped by arrival week.

    A centroid's initial weight is its player count in the log. Each week's points are assigned to
    the nearest start-of-week centroid, and each centroid is then updated to its new weighted mean.
    Weekly results are stored in ``centroids``; the saved model is not modified.
    """
    tables = InputTables(spark, data)
    output = output_folder(spark, output, "stream_adapt_centroids")
    tracker = _CentroidTracker(spark, output, tables.model)
    if not tracker.weekly.exists():
        tracker.start_from(tables.log)

    stream = tables.request_stream(pace.files_per_batch)
    requests = stream.withColumn("received_date", received_date())
    pace.run(requests.writeStream.foreachBatch(tracker.take_batch), output)

    rows = [
        (cluster, component, coordinate, weight)
        for cluster, (centroid, weight) in enumerate(tracker.state_before(date.max))
        for component, coordinate in enumerate(centroid)
    ]
    return small_table(spark, rows, RESULT_SCHEMA)


class _CentroidTracker:
    """Stores the projected point of each valid request and the centroids at the end of each week.

    The initial state is stored with a null ``week_start``.
    """

    def __init__(self, spark: SparkSession, output: str, model: SegmentationModel):
        self.spark = spark
        self.model = model
        self.weekly = KeyedTable(
            spark,
            join_path(output, "centroids"),
            WEEKLY_SCHEMA,
            ["week_start", "raw_cluster"],
        )
        coordinates_ddl = ", ".join(
            f"{column} double" for column in model.point_columns
        )
        self.points = LandingTable(
            spark,
            join_path(output, "points"),
            f"request_id bigint, received_date date, {coordinates_ddl}",
            key="request_id",
            day="received_date",
            prepare=self._to_points,
        )

    def start_from(self, log: DataFrame) -> None:
        labelled = scoring.label_players(log, self.model)
        sizes = dict(labelled.groupBy("raw_cluster").count().collect())
        centroids = enumerate(self.model.centroids)
        self._save(
            None,
            [
                WeightedCentroid(centroid, sizes.get(cluster, 0))
                for cluster, centroid in centroids
            ],
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        min_date = (
            self.points.insert(batch_df, batch_id)
            .rows.agg(F.min("received_date"))
            .first()[0]
        )
        if min_date is None:
            return
        # Each week is recomputed from all its points, so its data can span any number of batches.
        state = self.state_before(week_start(min_date))
        for week, days in groupby(
            map(date.fromisoformat, self.points.days()), week_start
        ):
            if week >= week_start(min_date):
                state = self._absorb(state, self.points.read(days))
                self._save(week, state)

    def state_before(self, week: date) -> list[WeightedCentroid]:
        is_earlier = col("week_start").isNull() | (col("week_start") < week)
        newest_first = self.weekly.read().orderBy(
            desc_nulls_last("week_start"), "raw_cluster"
        )
        latest = newest_first.filter(is_earlier).take(len(self.model.centroids))
        return [WeightedCentroid(row.centroid, row.weight) for row in latest]

    def _to_points(self, requests: DataFrame) -> DataFrame:
        valid_requests = validate_requests(requests).filter("is_valid")
        features = profiles.build_profile_features(valid_requests, self.model.top_games)
        points = scoring.with_points(features, self.model)
        return points.select("request_id", "received_date", *self.model.point_columns)

    def _absorb(
        self, state: list[WeightedCentroid], points: DataFrame
    ) -> list[WeightedCentroid]:
        """Update each centroid to the weighted mean of its position and its assigned points."""
        distances = scoring.squared_distances([centroid for centroid, _ in state])
        cluster_stats = (
            scoring.with_nearest_centroids(points, distances)
            .groupBy("raw_cluster")
            .agg(F.count("*"), array(*map(F.sum, self.model.point_columns)))
        )
        new_state = list(state)
        for cluster, count, sums in cluster_stats.collect():
            centroid, weight = state[cluster]
            mean = (weight * np.array(centroid) + sums) / (weight + count)
            new_state[cluster] = WeightedCentroid(mean.tolist(), weight + count)
        return new_state

    def _save(self, week: date | None, state: list[WeightedCentroid]) -> None:
        rows = [(week, cluster, *centroid) for cluster, centroid in enumerate(state)]
        self.weekly.upsert(small_table(self.spark, rows, WEEKLY_SCHEMA).coalesce(1))
