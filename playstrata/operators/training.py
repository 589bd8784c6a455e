"""The training pipeline: features, skew correction, scaling, PCA, k-means and persona mapping."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playstrata import schema
from playstrata.model import SegmentationModel
from playstrata.operators import kmeans, naming, pca, power, scoring
from playstrata.operators.features import (
    DEFAULT_TOP_GAMES,
    player_features,
    titles_by_rank,
    top_games,
)
from playstrata.personas import CASUAL, PERSONA_IDS
from playstrata.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training run."""

    n_top_games: int = DEFAULT_TOP_GAMES
    n_clusters: int = kmeans.DEFAULT_CLUSTERS
    variance_target: float = pca.DEFAULT_VARIANCE_TARGET
    starts: int = kmeans.DEFAULT_STARTS
    seed: int = kmeans.DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_top_games < 1 or self.starts < 1:
            raise ValueError("n_top_games and starts must be at least 1")
        if self.n_clusters < len(PERSONA_IDS):
            raise ValueError(
                f"n_clusters must be at least {len(PERSONA_IDS)}, one per persona"
            )
        if not 0 < self.variance_target < 1:
            raise ValueError("variance_target must lie between 0 and 1")


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class FitResult:
    """A trained model with its training features and fit metrics."""

    model: SegmentationModel
    features: DataFrame
    cluster_sizes: list[int]
    explained_variance: float
    cost: float

    def labelled_players(self) -> DataFrame:
        return scoring.label(self.features, self.model)


def fit_log(
    log: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    titles: Sequence[str] | None = None,
) -> FitResult:
    """Train on all players in a typed log, using its top games unless ``titles`` is given."""
    titles = titles or titles_by_rank(top_games(log, settings.n_top_games))
    return fit_features(materialize(player_features(log, titles)), titles, settings)


def fit_features(
    features: DataFrame,
    titles: Sequence[str],
    settings: TrainingSettings = DEFAULT_SETTINGS,
    correct_skew: bool = True,
) -> FitResult:
    """Train on materialized feature rows for ``titles``.

    Raises ``ValueError`` if there are fewer distinct points than clusters.
    """
    if not titles:
        raise ValueError(
            "there is nothing to train on: the log has no play with a title"
        )
    columns = schema.feature_columns(len(titles))
    if correct_skew:
        lambdas, _, origins = map(list, zip(*power.fit_lambdas(features, columns)))
    else:
        lambdas = [1.0] * len(columns)
        origins = [0.0] * len(columns)

    # Covariance equals correlation for standardised features, so one pass serves scaling and PCA.
    moments = pca.compute_moments(
        power.apply_yeo_johnson(features, columns, lambdas, origins)
    )
    components = pca.fit_principal_components(
        moments.correlation, settings.variance_target
    )
    if not len(components.loadings):
        raise ValueError(f"{settings.n_clusters} clusters need as many distinct points")

    z_scores = scoring.scale_features(
        features, lambdas, origins, moments.means, moments.scales
    )
    points = scoring.project(z_scores, components.loadings)
    point_columns = schema.point_columns(len(components.loadings))
    with kmeans.point_cloud(points, point_columns) as cloud:
        [best_fit] = cloud.cluster(
            [kmeans.ClusteringSpec(settings.n_clusters, settings.starts, settings.seed)]
        )

    base_model = SegmentationModel(
        top_games=list(titles),
        lambdas=lambdas,
        origins=origins,
        means=moments.means.tolist(),
        scales=moments.scales.tolist(),
        components=components.loadings.tolist(),
        centroids=best_fit.centroids.tolist(),
        cluster_personas=[CASUAL] * settings.n_clusters,
    )
    profiles = naming.cluster_profiles(scoring.label(features, base_model)).collect()
    personas = naming.map_clusters_to_personas(profiles)
    sizes = {profile.raw_cluster: profile.players for profile in profiles}
    clusters = range(settings.n_clusters)
    return FitResult(
        model=replace(
            base_model, cluster_personas=[personas.get(c, CASUAL) for c in clusters]
        ),
        features=features,
        cluster_sizes=[sizes.get(cluster, 0) for cluster in clusters],
        explained_variance=components.explained_variance,
        cost=best_fit.cost,
    )
