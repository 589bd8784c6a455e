"""Individual training and scoring stages, each using the saved model for its upstream stages.

They show the result of fitting a single stage on the current players, or applying it to them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playstrata.model import SegmentationModel
from playstrata.operators import kmeans, naming, pca, power, scoring
from playstrata.plans.context import JobContext
from playstrata.sources.files import join_path
from playstrata.sources.models import save_model
from playstrata.sources.tables import Data
from playstrata.sources.workspace import (
    materialize,
    output_folder,
    small_table,
    write_table,
)

LAMBDA_SCHEMA = "feature_index int, power_lambda double, log_likelihood double"
LOADING_SCHEMA = """
    component int, feature_index int, loading double, variance_ratio double, cumulative_ratio double
"""
CENTROID_SCHEMA = "raw_cluster int, component int, coordinate double, players bigint"


def power_fit(spark: SparkSession, data: Data) -> DataFrame:
    """Fit the skew correction: the maximum-likelihood Yeo-Johnson lambda for each feature."""
    job = JobContext(spark, data)
    fits = power.fit_lambdas(materialize(job.features), job.model.feature_columns)
    rows = [
        (index, fit.power_lambda, fit.log_likelihood) for index, fit in enumerate(fits)
    ]
    return small_table(spark, rows, LAMBDA_SCHEMA)


def standardize_fit(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each feature's mean and standard deviation after the saved skew correction."""
    job = JobContext(spark, data)
    return power.compute_scaling_stats(_apply_skew_correction(job.features, job.model))


def standardize(spark: SparkSession, data: Data) -> DataFrame:
    """Compute z-scores using the saved lambdas, refitting means and scales on current players."""
    job = JobContext(spark, data)
    model = job.model
    features = materialize(job.features)
    moments = pca.compute_moments(_apply_skew_correction(features, model))
    rescaled_model = replace(
        model, means=moments.means.tolist(), scales=moments.scales.tolist()
    )
    return scoring.with_z_scores(features, rescaled_model).select(
        "user_id", *model.z_columns
    )


def power_transform(spark: SparkSession, data: Data) -> DataFrame:
    """Apply the saved model's skew correction and scaling to every player's features."""
    job = JobContext(spark, data)
    return scoring.with_z_scores(job.features, job.model).select(
        "user_id", *job.model.z_columns
    )


def pca_fit(
    spark: SparkSession,
    data: Data,
    variance_target: float = pca.DEFAULT_VARIANCE_TARGET,
) -> DataFrame:
    """Fit PCA on the z-scores, keeping the fewest components that exceed the variance target."""
    covariance = pca.compute_moments(
        power_transform(spark, data).drop("user_id")
    ).covariance
    fit = pca.fit_principal_components(covariance, variance_target)
    ratios = fit.variance_ratios.tolist()
    cumulative = fit.variance_ratios.cumsum().tolist()
    rows = [
        (component, feature, loading, ratios[component], cumulative[component])
        for component, loadings in enumerate(fit.loadings.tolist())
        for feature, loading in enumerate(loadings)
    ]
    return small_table(spark, rows, LOADING_SCHEMA)


def pca_project(spark: SparkSession, data: Data) -> DataFrame:
    """Project every player onto the saved model's principal components."""
    job = JobContext(spark, data)
    coordinates_df = scoring.explode_coordinates(job.features, job.model)
    return coordinates_df.select("user_id", "component", "coordinate")


def kmeans_fit(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    n_clusters: int = kmeans.DEFAULT_CLUSTERS,
    starts: int = kmeans.DEFAULT_STARTS,
    seed: int = kmeans.DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means from scratch on the projected players, keeping the best of ``starts`` runs.

    Writes ``centroids``, including the cost. Returns each player's cluster and squared distance.
    """
    job = JobContext(spark, data)
    points_df = job.stored_points
    with kmeans.point_cloud(points_df, job.model.point_columns) as point_cloud:
        [best] = point_cloud.cluster([kmeans.ClusteringSpec(n_clusters, starts, seed)])
    centroids_df = (
        _centroid_table(spark, best).withColumn("cost", lit(best.cost)).coalesce(1)
    )
    write_table(
        centroids_df, join_path(output_folder(spark, output, "kmeans_fit"), "centroids")
    )
    assigned_df = scoring.with_nearest_centroids(
        points_df, scoring.squared_distances(best.centroids)
    )
    return assigned_df.select("user_id", "raw_cluster", "squared_distance")


def kmeans_assign(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each player to the nearest saved centroid, with the margin to the second nearest."""
    job = JobContext(spark, data)
    assigned_df = scoring.with_nearest_centroids(
        job.points, scoring.squared_distances(job.model.centroids)
    )
    return assigned_df.select(
        "user_id", "raw_cluster", "squared_distance", "runner_up_cluster", "margin"
    )


def kmeans_refine(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Warm-start k-means from the saved centroids on the current players, preserving cluster IDs.

    Saves the updated model to ``output`` and returns its centroids.
    """
    job = JobContext(spark, data)
    with kmeans.point_cloud(job.stored_points, job.model.point_columns) as point_cloud:
        clustering = point_cloud.refine(job.model.centroids)
    updated_model = replace(job.model, centroids=clustering.centroids.tolist())
    save_model(spark, updated_model, output_folder(spark, output, "kmeans_refine"))
    return _centroid_table(spark, clustering)


def cluster_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each raw cluster's size and the exact medians used to assign personas."""
    return naming.cluster_profiles(JobContext(spark, data).players)


def persona_map(spark: SparkSession, data: Data) -> DataFrame:
    """Recompute the saved model's cluster-to-persona mapping from the current players."""
    profiles_df = cluster_profiles(spark, data)
    clusters = profiles_df.collect()
    persona_by_cluster = naming.map_clusters_to_personas(clusters)
    rows = [(*cluster, persona_by_cluster[cluster.raw_cluster]) for cluster in clusters]
    return small_table(spark, rows, f"{profiles_df.schema.toDDL()}, persona_id int")


def _apply_skew_correction(features: DataFrame, model: SegmentationModel) -> DataFrame:
    return power.apply_yeo_johnson(
        features, model.feature_columns, model.lambdas, model.origins
    )


def _centroid_table(spark: SparkSession, clustering: kmeans.Clustering) -> DataFrame:
    rows = [
        (cluster, component, coordinate, int(clustering.sizes[cluster]))
        for cluster, centroid in enumerate(clustering.centroids.tolist())
        for component, coordinate in enumerate(centroid)
    ]
    return small_table(spark, rows, CENTROID_SCHEMA)
