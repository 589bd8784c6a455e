"""Jobs that evaluate the model's hyperparameters by fitting alternatives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playstrata.operators import experiments
from playstrata.operators.training import DEFAULT_SETTINGS, TrainingSettings
from playstrata.plans.context import JobContext
from playstrata.sources.files import join_path
from playstrata.sources.tables import Data
from playstrata.sources.workspace import output_folder, write_table


def choose_cluster_count(
    spark: SparkSession, data: Data, counts: Sequence[int] = experiments.CLUSTER_COUNTS
) -> DataFrame:
    """Cluster the players with each candidate cluster count and compare the fits."""
    job = JobContext(spark, data)
    return experiments.compare_cluster_counts(
        job.stored_points, job.model.point_columns, counts
    )


def sweep_vocabulary_and_variance(
    spark: SparkSession,
    data: Data,
    vocabulary_sizes: Sequence[int] = experiments.VOCABULARY_SIZES,
    variance_percents: Sequence[int] = experiments.VARIANCE_PERCENTS,
) -> DataFrame:
    """Report how the number of titles and the variance target affect coverage and model size."""
    return experiments.sweep_settings(
        JobContext(spark, data).log, vocabulary_sizes, variance_percents
    )


def seed_stability(
    spark: SparkSession, data: Data, seeds: Sequence[int] = experiments.SEEDS
) -> DataFrame:
    """Recluster with several random seeds and count how often each player keeps a persona."""
    job = JobContext(spark, data)
    return experiments.compare_seeds(job.features, job.model, seeds)


def compare_scalings(
    spark: SparkSession, data: Data, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train with and without skew correction to check whether outliers form their own clusters."""
    return experiments.compare_scalings(JobContext(spark, data).log, settings)


def persona_subsegments(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    n_subsegments: int = experiments.SUBSEGMENTS,
) -> DataFrame:
    """Split each persona into subsegments for targeted campaigns, and write ``centroids``."""
    job = JobContext(spark, data)
    columns = job.model.point_columns
    assignments, centroids = experiments.subsegment_personas(
        job.stored_points, columns, n_subsegments
    )
    write_table(
        centroids,
        join_path(output_folder(spark, output, "persona_subsegments"), "centroids"),
    )
    return assignments
