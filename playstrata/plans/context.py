"""Inputs and derived DataFrames shared by most jobs."""

import os
from functools import cached_property

from pyspark.sql import DataFrame

from playstrata.operators import scoring
from playstrata.operators.features import player_features
from playstrata.schema import MEASURES
from playstrata.sources.tables import InputTables
from playstrata.sources.workspace import materialize

FRANCHISE_VARIABLE = "PLAYSTRATA_FRANCHISE"


def resolve_franchise(override: str | None) -> str:
    """Return the given franchise pattern or series, falling back to the environment variable."""
    franchise = os.environ.get(FRANCHISE_VARIABLE) if override is None else override
    if franchise is None:
        raise ValueError(
            f"name the franchise to report on, or set {FRANCHISE_VARIABLE}"
        )
    return franchise


class JobContext(InputTables):
    """A job's input tables, plus player features and labels derived with the saved model."""

    @cached_property
    def features(self) -> DataFrame:
        """Per-player features for the model's titles."""
        return player_features(self.log, self.model.top_games)

    @cached_property
    def players(self) -> DataFrame:
        """Labelled players, read from a previous run if configured, or else scored from the log."""
        if self.inputs.players:
            return self.spark.read.parquet(self.inputs.path("players")).drop("persona")
        return scoring.label(self.features, self.model)

    @cached_property
    def stored_players(self) -> DataFrame:
        """Per-player measures and persona, materialized for reuse."""
        return materialize(self.players.select("user_id", *MEASURES, "persona_id"))

    @cached_property
    def points(self) -> DataFrame:
        """``features`` with labels, z-scores and PCA coordinates."""
        return scoring.with_points(self.features, self.model)

    @cached_property
    def stored_points(self) -> DataFrame:
        """Per-player persona and PCA coordinates, materialized for reuse."""
        return materialize(
            self.points.select("user_id", "persona_id", *self.model.point_columns)
        )
