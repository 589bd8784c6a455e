"""Jobs that train models end to end and manage saved models."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.operators import persona_reports, scoring, training
from playstrata.operators.log import deduplicate_feed, parse_log, append_records
from playstrata.operators.requests import label_requests
from playstrata.operators.training import DEFAULT_SETTINGS, TrainingSettings
from playstrata.sources import models
from playstrata.sources.logs import load_valid_lines
from playstrata.sources.tables import Data, InputTables
from playstrata.sources.workspace import output_folder, small_table

SUMMARY_SCHEMA = """
    log_rows bigint, players bigint, n_features int, n_components int,
    explained_variance double, cost double, cluster_personas string
"""


def train_from_csv(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on headerless CSV exports, save the model to ``output`` and summarise the fit.

    ``output`` defaults to the model path used by scoring jobs. Malformed lines are counted and
    skipped. If the input is missing or has no valid lines, an error is raised and nothing
    is saved.
    """
    log = parse_log(load_valid_lines(InputTables(spark, data).csv_lines))
    fit = training.fit_log(log, settings)
    models.save_model(spark, fit.model, output or models.default_model_path(spark))
    return _summarise_fit(log, fit)


def train_and_serve(
    spark: SparkSession, data: Data, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train an initial model on CSV exports, then score their players and all requests.

    The model is saved to the default path and reloaded, just as later scoring jobs will load it.
    Each row's ``source`` is ``log`` or ``request``. Invalid requests have a null persona.
    """
    tables = InputTables(spark, data)
    path = models.default_model_path(spark)
    requests_df = tables.requests.select("request_id", "body").distinct()
    fit = training.fit_log(parse_log(load_valid_lines(tables.csv_lines)), settings)
    model = models.load_model(spark, path, models.save_model(spark, fit.model, path))
    players_df = scoring.label(fit.features, model)
    predictions_df = label_requests(requests_df, model)
    return players_df.selectExpr(
        "'log' AS source", "user_id AS subject_id", "persona_id"
    ).union(predictions_df.selectExpr("'request'", "request_id", "persona_id"))


def train_segmentation(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the log, save the model to ``output`` and return each player's cluster and persona.

    ``output`` defaults to the model path used by scoring jobs. Players are scored with the model
    reloaded from storage.
    """
    fit = training.fit_log(InputTables(spark, data).log, settings)
    output = output or models.default_model_path(spark)
    models.save_model(spark, fit.model, output)
    labelled_df = scoring.label(fit.features, models.load_model(spark, output))
    return labelled_df.select("user_id", "raw_cluster", "persona_id")


def fit_segmentation(
    spark: SparkSession, data: Data, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the log without saving the model, and return the resulting persona sizes."""
    tables = InputTables(spark, data)
    fit = training.fit_log(tables.log, settings)
    return persona_reports.sizes(fit.labelled_players(), tables.catalogue)


def fit_summary(
    spark: SparkSession, data: Data, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the log without saving the model, and summarise the fit in one row."""
    log = InputTables(spark, data).log
    return _summarise_fit(log, training.fit_log(log, settings))


def retrain_frozen_vocabulary(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain on the log plus the feed, preserving the saved model's titles and their order.

    This keeps the model compatible with upstream systems that send profiles for those titles.
    Saves the new model to ``output`` and returns each player's old and new persona.
    """
    tables = InputTables(spark, data)
    old_model = tables.model
    log = append_records(tables.log, deduplicate_feed(tables.feed))
    fit = training.fit_log(log, settings, titles=old_model.top_games)
    models.save_model(
        spark, fit.model, output_folder(spark, output, "retrain_frozen_vocabulary")
    )
    old_labels_df = scoring.label(fit.features, old_model).withColumnRenamed(
        "persona_id", "old_persona_id"
    )
    return scoring.label(old_labels_df, fit.model).select(
        "user_id", "old_persona_id", "raw_cluster", "persona_id"
    )


def save_and_load_models(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Publish a registry's models as queryable tables and return the reloaded parameter values.

    An invalid model produces a single ``rejected`` row. Valid models can then be loaded by name
    from ``output``.
    """
    registry = models.read_registry(
        spark, InputTables(spark, data).inputs.path("model")
    )
    output = output_folder(spark, output, "save_and_load_models")
    return models.publish_registry(registry, output).drop("kind")


def _summarise_fit(log: DataFrame, fit: training.FitResult) -> DataFrame:
    row = (
        log.count(),
        sum(fit.cluster_sizes),
        len(fit.model.feature_columns),
        len(fit.model.components),
        fit.explained_variance,
        fit.cost,
        ",".join(map(str, fit.model.cluster_personas)),
    )
    return small_table(log.sparkSession, [row], SUMMARY_SCHEMA)
