"""Sensitivity analysis: refit parts of the model to measure how settings affect the personas.

``points`` is a materialized table of ``user_id``, ``persona_id`` and the coordinate ``columns``.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from playstrata import schema
from playstrata.functions import formulas
from playstrata.model import SegmentationModel
from playstrata.operators import kmeans, naming, pca, power, scoring, training
from playstrata.operators.features import (
    game_totals,
    player_features,
    rank_titles,
    titles_by_rank,
    top_games,
)
from playstrata.personas import CASUAL
from playstrata.sources.workspace import materialize, small_table

CLUSTER_COUNTS = (2, 3, 4, 5, 6, 7, 8)
VOCABULARY_SIZES = (10, 20, 40)
VARIANCE_PERCENTS = (75, 85, 95)
SEEDS = (42, 43, 44, 45, 46)
SUBSEGMENTS = 3

CLUSTER_COUNT_SCHEMA = """
    n_clusters int, players bigint, total_scatter double, cost double,
    smallest_cluster bigint, separation double
"""
SWEEP_SCHEMA = """
    n_top_games int, variance_pct int, n_features int, hours_pct double,
    n_components int, explained_variance double
"""


def compare_cluster_counts(
    points: DataFrame, columns: Sequence[str], k_values: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Compute the k-means cost and Calinski-Harabasz index (``separation``) for each feasible k."""
    with kmeans.point_cloud(points, columns) as cloud:
        feasible_k_values = [
            k for k in k_values if cloud.supports(kmeans.ClusteringSpec(k))
        ]
        results = cloud.cluster([kmeans.ClusteringSpec(k) for k in feasible_k_values])
    rows = []
    for k, result in zip(feasible_k_values, results):
        n_players = int(result.sizes.sum())
        scatter = result.total_scatter
        cost = result.cost
        denominator = cost * (k - 1)
        ch_index = (
            (scatter - cost) * (n_players - k) / denominator if denominator else None
        )
        rows.append((k, n_players, scatter, cost, int(result.sizes.min()), ch_index))
    return small_table(points.sparkSession, rows, CLUSTER_COUNT_SCHEMA)


def sweep_settings(
    log: DataFrame,
    vocabulary_sizes: Sequence[int] = VOCABULARY_SIZES,
    variance_percents: Sequence[int] = VARIANCE_PERCENTS,
) -> DataFrame:
    """Compute play-hour coverage and model size for each vocabulary size and variance target.

    Lambdas are fitted per feature and smaller vocabularies are prefixes of the largest, so one fit
    is enough: every smaller correlation matrix is a leading submatrix of the largest.
    """
    totals = materialize(game_totals(log))
    total_hours = totals.agg(F.sum("total_hours")).first()[0]
    top_titles = sorted(rank_titles(totals, max(vocabulary_sizes)).collect())

    columns = schema.feature_columns(len(top_titles))
    features = materialize(
        player_features(log, [title.game_name for title in top_titles])
    )
    lambdas, _, origins = zip(*power.fit_lambdas(features, columns))
    correlation = pca.compute_moments(
        power.apply_yeo_johnson(features, columns, lambdas, origins)
    ).correlation

    rows = []
    for size in vocabulary_sizes:
        n_features = len(schema.feature_columns(len(top_titles[:size])))
        covered_hours = sum(title.total_hours for title in top_titles[:size])
        coverage_pct = 100 * covered_hours / total_hours if total_hours else None
        for target in variance_percents:
            fit = pca.fit_principal_components(
                correlation[:n_features, :n_features], target / 100
            )
            pca_stats = (len(fit.loadings), fit.explained_variance)
            rows.append((size, target, n_features, coverage_pct, *pca_stats))
    return small_table(log.sparkSession, rows, SWEEP_SCHEMA)


def compare_seeds(
    features: DataFrame, model: SegmentationModel, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """Return each player's persona per seed and the number of runs that agree with it.

    Each seed reruns k-means with a single initialization.
    """
    columns = ["user_id", "persona_id", *naming.PROFILE_COLUMNS]
    points = materialize(
        scoring.with_points(features, model).select(*columns, *model.point_columns)
    )
    n_clusters = len(model.centroids)
    with kmeans.point_cloud(points, model.point_columns) as cloud:
        runs = cloud.cluster(
            [kmeans.ClusteringSpec(n_clusters, starts=1, seed=seed) for seed in seeds]
        )

    scores = {
        f"_run_{i}": scoring.centroid_scores(run.centroids)
        for i, run in enumerate(runs)
    }
    clusters = formulas.array_expr(map(formulas.position_of_minimum, scores))
    assignments = materialize(
        points.withColumns(scores).selectExpr(*columns, f"{clusters} AS clusters")
    )
    run_assignments = assignments.select(
        "*", posexplode("clusters").alias("run", "raw_cluster")
    )
    profiles = naming.cluster_profiles(run_assignments, ["run"]).collect()

    personas = []
    for run in range(len(runs)):
        mapping = naming.map_clusters_to_personas(
            [profile for profile in profiles if profile.run == run]
        )
        cluster_personas = [
            mapping.get(cluster, CASUAL) for cluster in range(n_clusters)
        ]
        personas.append(
            scoring.cluster_to_persona_id(cluster_personas, col("clusters")[run])
        )
    return (
        assignments.select(
            "user_id",
            col("persona_id").alias("saved_persona_id"),
            array(*personas).alias("personas"),
        )
        .select("*", posexplode("personas").alias("run", "persona_id"))
        .select(
            get(lit(list(seeds)), "run").alias("seed"),
            "user_id",
            "persona_id",
            expr(
                "size(personas) - size(array_remove(personas, persona_id)) AS agreeing_runs"
            ),
            "saved_persona_id",
        )
    )


def compare_scalings(
    log: DataFrame, settings: training.TrainingSettings = training.DEFAULT_SETTINGS
) -> DataFrame:
    """Return each player's persona with skew correction (``power``) and without (``plain``)."""
    titles = titles_by_rank(top_games(log, settings.n_top_games))
    features = materialize(player_features(log, titles))

    def fit_and_label(scaling: str) -> DataFrame:
        fit = training.fit_features(
            features, titles, settings, correct_skew=scaling == "power"
        )
        personas = fit.model.cluster_personas
        persona_sizes = [
            sum(
                size
                for size, label in zip(fit.cluster_sizes, personas)
                if label == persona
            )
            for persona in personas
        ]
        return fit.labelled_players().select(
            lit(scaling).alias("scaling"),
            "user_id",
            lit(len(fit.model.components)).alias("n_components"),
            "persona_id",
            get(lit(persona_sizes), "raw_cluster")
            .cast("bigint")
            .alias("persona_players"),
        )

    # Run both fits concurrently so each can use the executors the other leaves idle between passes.
    with ThreadPoolExecutor() as pool:
        power_future, plain_future = (
            pool.submit(
                inheritable_thread_target(log.sparkSession)(fit_and_label), scaling
            )
            for scaling in ("power", "plain")
        )
    return power_future.result().unionByName(plain_future.result())


def subsegment_personas(
    points: DataFrame, columns: Sequence[str], n_subsegments: int = SUBSEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Cluster players within each persona and return player assignments and subsegment summaries.

    Subsegments are numbered from 0 within a persona by descending size, with ties broken by lowest
    user id. A persona with too few distinct points gets fewer than ``n_subsegments``.
    """
    with kmeans.point_cloud(points, columns, group="persona_id") as cloud:
        k_values = range(1, n_subsegments + 1)
        candidates = [
            [kmeans.ClusteringSpec(k, group=persona) for k in k_values]
            for persona in cloud.groups
        ]
        results = cloud.cluster(
            [max(filter(cloud.supports, specs)) for specs in candidates]
        )
    distances = lit(None).cast("array<double>")
    for result in results:
        group_dists = scoring.squared_distances(result.centroids)
        distances = when(col("persona_id") == result.group, group_dists).otherwise(
            distances
        )
    assignments = materialize(
        points.withColumn("distances", distances)
        .withColumn("cell", expr(formulas.position_of_minimum("distances")))
        .drop("distances")
    )

    rank_window = Window.partitionBy("persona_id").orderBy(
        desc("players"), "first_user"
    )
    subsegments = materialize(
        assignments.groupBy("persona_id", "cell")
        .agg(
            count("*").alias("players"),
            F.min("user_id").alias("first_user"),
            array(*map(avg, columns)).alias("centroid"),
        )
        .withColumn("subsegment", row_number().over(rank_window) - 1)
    )
    centroid = [f"centroid[{position}]" for position in range(len(columns))]
    distance_expr = formulas.squared_distance(columns, centroid)
    # Safe to broadcast: there are at most ``n_subsegments`` rows per persona.
    members = assignments.join(broadcast(subsegments), ["persona_id", "cell"]).select(
        "user_id",
        "persona_id",
        "subsegment",
        expr(distance_expr).alias("squared_distance"),
    )
    return members, subsegments.select(
        "persona_id", "subsegment", "players", "centroid"
    )
