"""Player segmentation as a ``pyspark.ml`` estimator and model, for use in ML pipelines.

Both accept a raw or typed log. The model returns one labelled row per player.
"""

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from playstrata.model import SegmentationModel
from playstrata.operators import profiles, scoring, training
from playstrata.operators.log import parse_log
from playstrata.operators.training import TrainingSettings
from playstrata.personas import DEFAULT_CATALOGUE, Catalogue
from playstrata.sources.files import join_path
from playstrata.sources.models import load_model, save_model


class PlayerSegmentation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits personas to a log. Its params are the fields of ``TrainingSettings``."""

    n_top_games = Param(
        Params._dummy(), "n_top_games", "titles to track", TypeConverters.toInt
    )
    n_clusters = Param(
        Params._dummy(), "n_clusters", "clusters to find", TypeConverters.toInt
    )
    variance_target = Param(
        Params._dummy(),
        "variance_target",
        "variance share to exceed",
        TypeConverters.toFloat,
    )
    starts = Param(Params._dummy(), "starts", "k-means starts", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)

    def __init__(self, **settings: float):
        super().__init__()
        self._setDefault(**asdict(training.DEFAULT_SETTINGS))
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> "PlayerSegmentationModel":
        settings = {
            field.name: self.getOrDefault(field.name)
            for field in fields(TrainingSettings)
        }
        fit = training.fit_log(parse_log(dataset), TrainingSettings(**settings))
        return PlayerSegmentationModel(fit.model)


class PlayerSegmentationModel(Model, MLReadable, MLWritable):
    """Model that labels logs and profiles using a fitted ``SegmentationModel``."""

    def __init__(self, fitted: SegmentationModel):
        super().__init__()
        self.fitted = fitted

    def predict(
        self, dataset: DataFrame, catalogue: Catalogue = DEFAULT_CATALOGUE
    ) -> DataFrame:
        """Return the features, persona and marketing action for each pre-aggregated profile."""
        labelled = profiles.label_profiles(dataset, self.fitted)
        predictions = labelled.select("*", *scoring.prediction_columns(catalogue))
        return predictions.drop("raw_cluster", "persona_id")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return scoring.label_players(parse_log(dataset), self.fitted)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.fitted, join_path(path, "model"))


class _ModelReader(MLReader):
    def load(self, path: str) -> PlayerSegmentationModel:
        return PlayerSegmentationModel(
            load_model(self.sparkSession, join_path(path, "model"))
        )
