"""Check skew correction, PCA and k-means against brute-force reference implementations."""

import numpy as np
import pytest

from playstrata import load_model
from playstrata.operators import kmeans, naming, pca, power
from playstrata.plans import model_steps
from playstrata.sources.workspace import small_table
from tests import brute_force
from tests.helpers import to_pandas_by_user, changed_settings


def matrix_to_df(spark, matrix):
    ddl = ", ".join(f"x{i} double" for i in range(matrix.shape[1]))
    return small_table(spark, matrix.tolist(), ddl)


def test_lambda_mean_and_scale_match_known_values(spark):
    df = matrix_to_df(spark, np.array([[0, 1, 2, 5, 10, 50, 200, 1000.0]]).T)
    [fit] = power.fit_lambdas(df, ["x0"])
    moments = pca.compute_moments(
        power.apply_yeo_johnson(df, ["x0"], [fit.power_lambda])
    )
    actual = [fit.power_lambda, moments.means[0], moments.scales[0]]
    assert actual == pytest.approx([-0.17258, 1.94043, 1.32492], abs=1e-4)


def test_fit_lambdas_handles_extreme_distributions(spark):
    rng, n = np.random.default_rng(0), 2000
    matrix = np.column_stack(
        [
            np.where(np.arange(n) < 12, rng.lognormal(2, 1, n), 0),
            np.where(np.arange(n) < 1, 0.25, 0),
            np.where(np.arange(n) < 3, -2.0, 0),
            np.r_[-0.5, np.where(np.arange(n - 1) < 12, 40.0, 0)],
            50 - rng.exponential(3, n),
            -rng.lognormal(0, 1, n),
            rng.normal(0, 5, n),
            rng.lognormal(0, 12, n),
            np.full(n, 7.0),
        ]
    )
    df = matrix_to_df(spark, matrix)
    fits = power.fit_lambdas(df, df.columns)

    assert fits[1].power_lambda < -5000 and fits[2].power_lambda > 500
    assert fits[-1] == (1.0, None, 0.0)
    for x, fit in zip(matrix.T[:-1], fits):
        assert fit.power_lambda == pytest.approx(
            brute_force.best_lambda(x), rel=1e-6, abs=1e-7
        )
        assert fit.log_likelihood == pytest.approx(
            brute_force.log_likelihood(x, fit.power_lambda)
        )
    union_fits = power.fit_lambdas(df.union(df), df.columns)
    assert [fit.power_lambda for fit in union_fits] == pytest.approx(
        [f.power_lambda for f in fits]
    )


def test_near_constant_feature_values_stay_distinct_under_fitted_lambda(spark):
    common = np.array([1.0, 1, 1, -1, -1, -1])
    rare = np.array([0.5, 2, -0.5, -0.5, -2, 0.5])
    df = matrix_to_df(spark, np.vstack([rare, *[common] * 1999]))
    lambdas, _, origins = zip(*power.fit_lambdas(df, df.columns))
    assert min(map(abs, lambdas)) > 1000

    transformed_df = power.apply_yeo_johnson(df, df.columns, lambdas, origins)
    signs = np.sign(rare - common)
    assert pca.compute_moments(transformed_df).correlation == pytest.approx(
        np.outer(signs, signs)
    )


@pytest.mark.parametrize("origin", [-3, 0.5])
def test_z_scores_are_invariant_to_origin(spark, origin):
    x = np.array([-40, -1, -1e-3, 0, 1e-3, 1, 7, 90])
    lambdas = [-4, 0, 1e-9, 0.7, 2, 5]
    df = matrix_to_df(spark, np.column_stack([x] * 6))
    shifted = np.array(
        power.apply_yeo_johnson(df, df.columns, lambdas, [origin] * 6).collect()
    )
    unshifted = brute_force.transform(np.column_stack([x] * 6), lambdas)
    actual, expected = (
        (y - y.mean(axis=0)) / y.std(axis=0) for y in (shifted, unshifted)
    )
    assert actual == pytest.approx(expected)


def test_fit_lambdas_rejects_non_finite_values(spark):
    with pytest.raises(ValueError, match="not finite"):
        power.fit_lambdas(matrix_to_df(spark, np.array([[1.0], [np.inf]])), ["x0"])


@pytest.mark.parametrize("exponent", [-30, -0.5, 0, 1e-12, 1, 2 - 1e-12, 2, 3.5])
def test_yeo_johnson_matches_formula_and_is_monotonic(spark, exponent):
    x = np.array([-40, -1, -1e-3, 0, 1e-3, 1, 7, 1e6])
    transformed_df = power.apply_yeo_johnson(
        matrix_to_df(spark, x[:, None]), ["x0"], [exponent]
    )
    actual = [value for (value,) in transformed_df.collect()]
    assert actual == pytest.approx(brute_force.yeo_johnson(x, exponent), rel=1e-11)
    assert actual == sorted(actual)


def test_power_fit_job(spark, truth):
    fits = sorted(model_steps.power_fit(spark, truth.folder).collect())
    expected = [brute_force.best_lambda(x) for x in truth.features.T]
    assert [fit.power_lambda for fit in fits] == pytest.approx(
        expected, rel=1e-7, abs=1e-8
    )


def test_moments_are_numerically_stable_for_large_offsets_and_constant_columns(spark):
    noise = np.random.default_rng(1).normal(size=(500, 2))
    matrix = np.column_stack([noise[:, 0] + 1e9, noise.sum(axis=1), np.full(500, 0.1)])
    moments = pca.compute_moments(matrix_to_df(spark, matrix).repartition(7))
    assert moments.rows == 500
    assert moments.covariance == pytest.approx(np.cov(matrix.T, bias=True), abs=1e-6)
    assert moments.varies.tolist() == [True, True, False] and moments.scales[2] == 1


def test_explained_variance_must_strictly_exceed_target():
    assert (
        len(pca.fit_principal_components(np.diag([2.0, 1.0, 1.0]), 0.75).loadings) == 3
    )
    assert (
        len(pca.fit_principal_components(np.diag([2.0, 1.0, 1.0]), 0.74).loadings) == 2
    )


def test_pca_fit_job(spark, truth):
    rows = np.array(sorted(model_steps.pca_fit(spark, truth.folder).collect())).reshape(
        -1, 26, 5
    )
    axes, variance_ratios = brute_force.principal_axes(
        brute_force.z_scores(truth.features, truth.model)
    )
    loadings = rows[:, :, 2]
    assert rows[:, 0, 3] == pytest.approx(variance_ratios)
    assert rows[:, 0, 4] == pytest.approx(variance_ratios.cumsum())
    assert np.abs(loadings @ axes.T) == pytest.approx(np.eye(len(axes)), abs=1e-7)
    assert (loadings.max(axis=1) >= -loadings.min(axis=1)).all()


def test_kmeans_fit_job(spark, truth, tmp_path):
    players = to_pandas_by_user(model_steps.kmeans_fit(spark, truth.folder, tmp_path))
    brute_force.assert_good_clustering(
        truth.points, players.raw_cluster.to_numpy(), slack=0.02
    )

    centroid_rows = np.array(
        sorted(spark.read.parquet(str(tmp_path / "centroids")).collect())
    )
    distances = brute_force.squared_distances(
        truth.points, centroid_rows[:, 2].reshape(4, -1)
    )
    assert players.squared_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert centroid_rows[0, -1] == pytest.approx(players.squared_distance.sum())


def test_kmeans_refine_job(spark, truth, tmp_path):
    rows = np.array(
        sorted(model_steps.kmeans_refine(spark, truth.folder, tmp_path).collect())
    )
    centroids, labels = brute_force.lloyd(truth.points, truth.model.centroids)
    assert rows[:, 2].reshape(4, -1) == pytest.approx(centroids)
    assert rows[:, 3].reshape(4, -1)[:, 0].tolist() == np.bincount(labels).tolist()
    assert np.array(load_model(spark, tmp_path).centroids) == pytest.approx(centroids)


def test_refine_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centroid(spark):
    points_df = matrix_to_df(spark, np.array([[0.0], [0.0], [1.0], [2.0]]))
    with kmeans.point_cloud(points_df, ["x0"]) as dataset:
        refined = dataset.refine([[0.0], [2.0], [99.0]])
    assert refined.centroids.ravel() == pytest.approx([1 / 3, 2, 99])
    assert refined.sizes.tolist() == [3, 1, 0]


def test_clustering_isolates_outliers_regardless_of_partitioning(spark, as_if_large):
    rng = np.random.default_rng(2)
    inliers = rng.normal(size=(9000, 3)) + 6 * rng.integers(2, size=(9000, 1))
    matrix = np.vstack([inliers, np.zeros((4500, 3)), [[900, 0, 0], [0, -700, 0]]])
    results = []
    for partitions in ("1", "17"):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            with kmeans.point_cloud(
                matrix_to_df(spark, matrix), ["x0", "x1", "x2"]
            ) as dataset:
                results += dataset.cluster([kmeans.ClusteringSpec()])
    assert sorted(results[0].sizes)[:2] == [1, 1]
    assert results[0].centroids == pytest.approx(results[1].centroids)
    assert results[0].total_scatter == pytest.approx(
        len(matrix) * matrix.var(axis=0).sum()
    )


def test_kmeans_restarts_use_distinct_initial_centroids_and_converge(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 3)) + 4 * rng.integers(2, size=(3000, 3))
    spec = kmeans.ClusteringSpec()
    with kmeans.point_cloud(matrix_to_df(spark, matrix), ["x0", "x1", "x2"]) as dataset:
        initial_centroids = dataset.starts(spec) + dataset.starts(
            spec._replace(seed=43)
        )
        [runs], [best] = dataset.run_starts([spec]), dataset.cluster([spec])
    assert (
        len({np.unique(centroids, axis=0).tobytes() for centroids in initial_centroids})
        == 40
    )
    assert len(runs) == 20 and all(run.is_settled for run in runs)
    assert best.cost == pytest.approx(min(run.cost for run in runs), rel=1e-12)
    assert best.cost < max(run.cost for run in runs)


def test_persona_mapping_multiplies_medians_and_breaks_ties_by_lowest_id(spark):
    ddl = "raw_cluster int, median_total_hours int, median_purchased int, median_max_hours int"
    rows = [
        (4, 900, 1, 900),
        (3, 100, 20, 5),
        (2, 10, 30, 5),
        (1, 10, 30, 900),
        (0, 1, 1, 1),
    ]
    clusters = small_table(spark, rows, ddl).collect()
    assert naming.map_clusters_to_personas(clusters) == {3: 0, 1: 1, 4: 2, 2: 3, 0: 3}
    with pytest.raises(ValueError, match="4 personas"):
        naming.map_clusters_to_personas(clusters[:3])
