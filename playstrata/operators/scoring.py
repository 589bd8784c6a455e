"""Score feature rows with a model.

Labelling is a projection with the model parameters inlined as literals. It needs no shuffle,
broadcast or Python UDF, and works on both batch and streaming DataFrames. Only operations that
need the PCA coordinates multiply by the full component matrix.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    lit,
    map_from_arrays,
    try_element_at,
)

from playstrata import schema
from playstrata.functions import formulas, kernels
from playstrata.model import SegmentationModel
from playstrata.operators.features import player_features
from playstrata.operators.joins import join_lookup
from playstrata.operators.log import is_play
from playstrata.personas import Catalogue

Matrix = Sequence[Sequence[float]]


def scale_features(
    features: DataFrame,
    lambdas: Sequence[float],
    origins: Sequence[float],
    means: Sequence[float],
    scales: Sequence[float],
) -> DataFrame:
    """Add the skew-corrected, standardised features as ``z_00``, ``z_01``, etc."""
    input_columns = schema.feature_columns(len(lambdas) - len(schema.MEASURES))
    z_exprs = map(formulas.z_score, input_columns, lambdas, origins, means, scales)
    return _add_columns(features, schema.z_columns(len(lambdas)), z_exprs)


def matrix_product(matrix: Matrix, columns: Sequence[str]) -> Column:
    """Return an array with the dot product of each matrix row and ``columns``.

    Spark SQL has no matrix product, and an unrolled expression exceeds the JVM's code size limit.
    """
    weights = np.array(matrix, dtype=float)

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return kernels.multiply_matrix_vectors(weights, vectors)

    return multiply(F.expr(formulas.array_expr(columns)))


def project(z_scores: DataFrame, components: Matrix) -> DataFrame:
    """Project the z-scores onto each component, adding ``pc_00``, ``pc_01``, etc."""
    point = matrix_product(components, schema.z_columns(len(components[0])))
    names = schema.point_columns(len(components))
    coordinates = (
        f"coalesce(get(_point, {position}), 0D)" for position in range(len(names))
    )
    return _add_columns(z_scores.withColumn("_point", point), names, coordinates).drop(
        "_point"
    )


def explode_coordinates(features: DataFrame, model: SegmentationModel) -> DataFrame:
    """Explode each feature row into one row per ``component`` with its ``coordinate``."""
    loadings = formulas.array_expr(
        formulas.array_expr(map(formulas.number, c)) for c in model.components
    )
    terms = [
        f"get(_loadings, {position}) * {z}"
        for position, z in enumerate(model.z_columns)
    ]
    return (
        with_z_scores(features, model)
        .selectExpr("*", f"posexplode({loadings}) AS (component, _loadings)")
        .selectExpr(
            *features.columns, "component", f"{formulas.sum_expr(terms)} AS coordinate"
        )
    )


def with_z_scores(features: DataFrame, model: SegmentationModel) -> DataFrame:
    return scale_features(
        features, model.lambdas, model.origins, model.means, model.scales
    )


def with_points(features: DataFrame, model: SegmentationModel) -> DataFrame:
    """Add the z-scores, PCA coordinates, ``raw_cluster`` and ``persona_id``."""
    return project(
        _with_labels(with_z_scores(features, model), model), model.components
    )


def label(features: DataFrame, model: SegmentationModel) -> DataFrame:
    """Add ``raw_cluster`` and ``persona_id`` to feature rows."""
    return _with_labels(with_z_scores(features, model), model).drop(*model.z_columns)


def label_players(log: DataFrame, model: SegmentationModel) -> DataFrame:
    """Return each player in the log with their features, ``raw_cluster`` and ``persona_id``."""
    return label(player_features(log, model.top_games), model)


def label_players_by_model(
    log: DataFrame, models: Mapping[str, SegmentationModel]
) -> DataFrame:
    """Label each player with a ``<name>_persona_id`` per model, aggregating the log only once."""
    titles = list(
        dict.fromkeys(title for model in models.values() for title in model.top_games)
    )
    return label_features_by_model(player_features(log, titles), titles, models)


def label_features_by_model(
    features: DataFrame, titles: Sequence[str], models: Mapping[str, SegmentationModel]
) -> DataFrame:
    """Add a ``<name>_persona_id`` per model. ``titles`` must include every model's titles."""
    temp_names = {column: f"_{column}" for column in schema.title_columns(len(titles))}
    hours = dict(zip(titles, map(col, temp_names.values())))
    players = features.withColumnsRenamed(temp_names)
    for name, model in models.items():
        model_columns = dict(
            zip(
                schema.title_columns(len(model.top_games)),
                map(hours.get, model.top_games),
            )
        )
        labelled = label(players.withColumns(model_columns), model).drop(
            "raw_cluster", *model_columns
        )
        players = labelled.withColumnRenamed("persona_id", f"{name}_persona_id")
    return players.withColumnsRenamed(
        {temp: column for column, temp in temp_names.items()}
    )


def label_plays(
    log: DataFrame,
    players: DataFrame,
    columns: Sequence[str] = ("persona_id",),
    how: str = "inner",
) -> DataFrame:
    """Enrich play events with their player's ``columns``. ``players`` should be materialized.

    With ``how="left"``, plays with an unmatched or null ``user_id`` are kept with null ``columns``.
    """
    plays = log.filter(is_play()).select("user_id", "game_name", "hours")
    return join_players(plays, players, columns, how)


def join_players(
    df: DataFrame,
    players: DataFrame,
    columns: Sequence[str] = ("persona_id",),
    how: str = "inner",
) -> DataFrame:
    """Join rows derived from plays to ``players`` on ``user_id``, handling join key skew."""
    lookup = players.select(
        "user_id", *columns, col("unique_games_played").alias("_plays")
    )
    return join_lookup(df, lookup, "user_id", "_plays", how)


def squared_distances(centroids: Matrix) -> Column:
    """Return an array of squared distances from a row's point to each centroid."""
    point_columns = schema.point_columns(len(centroids[0]))
    return F.expr(
        formulas.array_expr(
            formulas.squared_distance(point_columns, map(formulas.number, centroid))
            for centroid in centroids
        )
    )


def centroid_scores(centroids: Matrix) -> Column:
    """Return ``squared_distances`` minus the point's squared norm, which preserves the ranking."""
    weights = [
        [*(-2 * centroid), centroid @ centroid] for centroid in np.array(centroids)
    ]
    return matrix_product(
        weights, [*schema.point_columns(len(centroids[0])), formulas.number(1)]
    )


def with_nearest_centroids(points: DataFrame, distances: Column) -> DataFrame:
    """Add the two nearest centroids, given an array of squared distances to every centroid.

    The columns are ``raw_cluster``, ``squared_distance``, ``runner_up_cluster`` and ``margin``
    (the runner-up's squared distance minus the nearest's). Ties go to the lower centroid index.
    """
    sort_expr = "sort_array(arrays_zip(_distances, sequence(0, size(_distances) - 1)))"
    return (
        points.withColumn("_distances", distances)
        .selectExpr(
            "*",
            f"cast({sort_expr} AS array<struct<distance double, id int>>) AS _nearest",
        )
        .withColumns(
            {
                "raw_cluster": F.expr("_nearest[0].id"),
                "squared_distance": F.expr("_nearest[0].distance"),
                "runner_up_cluster": F.expr("get(_nearest, 1).id"),
                "margin": F.expr("get(_nearest, 1).distance - _nearest[0].distance"),
            }
        )
        .drop("_distances", "_nearest")
    )


def cluster_to_persona_id(
    cluster_personas: Sequence[int], raw_cluster: Column
) -> Column:
    return get(lit(list(cluster_personas)), raw_cluster)


def persona_name(catalogue: Catalogue) -> Column:
    """Look up the name for ``persona_id`` in the catalogue."""
    return _lookup_by_persona(
        {persona_id: persona.name for persona_id, persona in catalogue.items()}
    ).alias("persona")


def marketing_action(catalogue: Catalogue) -> Column:
    """Look up the marketing action for ``persona_id`` in the catalogue."""
    actions = {
        persona_id: persona.marketing_action
        for persona_id, persona in catalogue.items()
    }
    return _lookup_by_persona(actions).alias("marketing_action")


def prediction_columns(catalogue: Catalogue) -> list[Column]:
    """Return the three scoring response columns, derived from ``persona_id``."""
    columns = (col("persona_id"), persona_name(catalogue), marketing_action(catalogue))
    return [
        column.alias(name) for column, name in zip(columns, schema.PREDICTION_COLUMNS)
    ]


def _with_labels(z_scores: DataFrame, model: SegmentationModel) -> DataFrame:
    # With components W, the centroid c that minimises |Wz - c|^2 also minimises |c|^2 - 2 (cW) z.
    # This takes one dot product per centroid and avoids computing the PCA projection.
    centroids = np.array(model.centroids)
    weights = -2 * centroids @ np.array(model.components)
    scores = formulas.array_expr(
        f"{formulas.number(centroid @ centroid)} + {formulas.dot_product_expr(row, model.z_columns)}"
        for centroid, row in zip(centroids, weights)
    )
    return (
        z_scores.withColumn("_scores", F.expr(scores))
        .withColumn("raw_cluster", F.expr(formulas.position_of_minimum("_scores")))
        .withColumn(
            "persona_id",
            cluster_to_persona_id(model.cluster_personas, col("raw_cluster")),
        )
        .drop("_scores")
    )


def _add_columns(
    df: DataFrame, names: Sequence[str], exprs: Iterable[str]
) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in zip(names, exprs)]
    )


def _lookup_by_persona(mapping: dict[int, str]) -> Column:
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, col("persona_id"))
