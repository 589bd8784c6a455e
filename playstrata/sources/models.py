"""Saving and loading models.

A model is stored as Parquet, partitioned by parameter with one row per value, so any engine can
query it. Models can also be loaded from a registry, a table with one named model per row, and an
entire registry can be published in the same partitioned layout.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import fields

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, expr, inline, when

from playstrata.model import SegmentationModel, UnusableModelError
from playstrata.schema import MEASURES
from playstrata.sources import files
from playstrata.sources.versions import VersionedFolder
from playstrata.sources.workspace import (
    collect_small,
    persistent_folder,
    small_table,
    write_table,
)

logger = logging.getLogger(__name__)

MODEL_KIND = "segmentation"
CURRENT = "current"
PREVIOUS = "previous"
REJECTED = "rejected"

# Marks a version that contains a published registry rather than a single model.
REGISTRY_FOLDER = "_by_name"

PARAMETERS = tuple(field.name for field in fields(SegmentationModel))
VECTOR_PARAMETERS = ("lambdas", "means", "scales", "cluster_personas")
MATRIX_PARAMETERS = ("components", "centroids")
MAX_PARAMETER_ROWS = 2_000_000

PARAMETER_SCHEMA = """
    parameter string, outer_index int, inner_index int, game_name string, amount double
"""
STORED_SCHEMA = f"kind string, {PARAMETER_SCHEMA}"
REGISTRY_SCHEMA = """
    model_name string, kind string, top_games array<string>,
    lambdas array<double>, means array<double>, scales array<double>,
    components array<array<double>>, centroids array<array<double>>, cluster_personas array<int>
"""


def default_model_path(spark: SparkSession) -> str:
    """Return the default model path for training and scoring, which is stable across runs."""
    return files.join_path(persistent_folder(spark), "playstrata", "model")


def save_model(spark: SparkSession, model: SegmentationModel, path: str) -> str:
    """Save a model as the current version at ``path`` and return the version name.

    The commit is atomic: readers see the old model until the new one is complete, and the old
    files are retained for rollback.
    """
    folder = VersionedFolder(spark, path)
    df = small_table(
        spark, [(MODEL_KIND, *row) for row in _to_parameter_rows(model)], STORED_SCHEMA
    )
    with folder.commit(folder.next_number()) as version_path:
        df.coalesce(1).write.partitionBy("parameter").parquet(version_path)
    logger.info("saved the model at %s as %s", path, _version_name(version_path))
    return _version_name(version_path)


def publish_registry(registry: DataFrame, path: str) -> DataFrame:
    """Publish all registry models as the current version at ``path`` and return the stored rows.

    An unusable model is stored with the single parameter ``rejected``.
    """
    parameter_arrays = [
        expr(
            "transform(top_games, (title, i) -> struct('top_games', i, 0, title, NULL))"
        ),
        *[
            _flatten_matrix(name, f"transform({name}, number -> array(number))")
            for name in VECTOR_PARAMETERS
        ],
        *[_flatten_matrix(name, name) for name in MATRIX_PARAMETERS],
    ]
    array_type = f"array<struct<{PARAMETER_SCHEMA}>>"
    rejected_marker = expr(f"array(struct('{REJECTED}', 0, 0, NULL, NULL))").cast(
        array_type
    )
    parameter_rows = concat(*(column.cast(array_type) for column in parameter_arrays))
    rows = inline(when(_is_usable(), parameter_rows).otherwise(rejected_marker))

    folder = VersionedFolder(registry.sparkSession, path)
    with folder.commit(folder.next_number()) as version_path:
        stored = write_table(
            registry.select("model_name", "kind", rows), version_path, ["parameter"]
        )
        files.create_marker(
            registry.sparkSession, files.join_path(version_path, REGISTRY_FOLDER)
        )
    return stored


def load_model(
    spark: SparkSession, path: str, name: str = CURRENT
) -> SegmentationModel:
    """Load the model ``name`` from a registry table, a published registry or a saved model.

    For a saved model, ``name`` is ``current``, ``previous`` or a version name returned by
    ``save_model``. Raises ``FileNotFoundError`` if the model does not exist, and
    ``UnusableModelError`` if the artifact is unfitted, incomplete or of the wrong kind.
    """
    return load_named_model(spark, path, name)[1]


def load_named_model(
    spark: SparkSession, path: str, name: str
) -> tuple[str, SegmentationModel]:
    """Like ``load_model``, but return a tuple of the registry or version name and the model."""
    version_paths = [
        version.path for version in VersionedFolder(spark, path).versions()
    ]
    if not version_paths:
        return name, _load_from_registry(spark, path, name)
    reader = spark.read.schema(f"model_name string, {STORED_SCHEMA}")
    paths_by_name = dict(zip([CURRENT, PREVIOUS], reversed(version_paths))) | {
        _version_name(v): v for v in version_paths
    }
    if files.exists(spark, files.join_path(version_paths[-1], REGISTRY_FOLDER)):
        stored = reader.parquet(version_paths[-1]).filter(col("model_name") == name)
    elif name in paths_by_name:
        name, stored = _version_name(paths_by_name[name]), reader.parquet(
            paths_by_name[name]
        )
        stored = stored.filter(col("model_name").isNull())
    else:
        raise _model_not_found_error(path, name)
    rows = collect_small(stored.coalesce(1), f"model {path}", MAX_PARAMETER_ROWS)
    if not rows:
        raise _model_not_found_error(path, name)
    return name, _from_parameter_rows(rows)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(str(path))


def _load_from_registry(spark: SparkSession, path: str, name: str) -> SegmentationModel:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no model at {path}; train one first")
    if not files.is_parquet(spark, path):
        raise UnusableModelError(
            f"{path} is neither a saved model nor a model registry"
        )
    entry = read_registry(spark, path).filter(col("model_name") == name).first()
    if entry is None:
        raise _model_not_found_error(path, name)
    _require_kind(entry.kind)
    return SegmentationModel(
        **{param: entry[param] for param in PARAMETERS if param in entry}
    )


def _is_usable() -> Column:
    """Return a predicate that is true where a registry row is a valid ``SegmentationModel``."""

    def is_valid_vector(vector: str, length: str) -> str:
        all_finite = f"forall({vector}, number -> abs(number) < double('Infinity'))"
        return f"size({vector}) = {length} AND {all_finite}"

    n_features = f"size(top_games) + {len(MEASURES)}"
    conditions = [
        f"kind = '{MODEL_KIND}'",
        *[f"size({name}) > 0" for name in ("top_games", *MATRIX_PARAMETERS)],
        *[is_valid_vector(name, n_features) for name in ("lambdas", "means", "scales")],
        f"forall(components, component -> {is_valid_vector('component', n_features)})",
        f"forall(centroids, centroid -> {is_valid_vector('centroid', 'size(components)')})",
        is_valid_vector("cluster_personas", "size(centroids)"),
        "array_min(scales) > 0",
    ]
    return expr(" AND ".join(conditions))


def _flatten_matrix(parameter: str, matrix: str) -> Column:
    """Flatten a matrix into an array of ``PARAMETER_SCHEMA`` structs, one per element."""
    row_expr = (
        f"transform(line, (amount, j) -> struct('{parameter}', i, j, NULL, amount))"
    )
    return expr(f"flatten(transform({matrix}, (line, i) -> {row_expr}))")


def _to_parameter_rows(model: SegmentationModel) -> Iterator[tuple]:
    """Serialize a model to ``PARAMETER_SCHEMA`` rows."""
    for name in PARAMETERS:
        for outer_index, entry in enumerate(getattr(model, name)):
            if name == "top_games":
                yield name, outer_index, 0, entry, None
            else:
                for inner_index, value in enumerate(
                    entry if name in MATRIX_PARAMETERS else [entry]
                ):
                    yield name, outer_index, inner_index, None, float(value)


def _from_parameter_rows(rows: list[Row]) -> SegmentationModel:
    entries = defaultdict(lambda: defaultdict(list))
    for row in rows:
        _require_kind(row.kind)
        if row.parameter == REJECTED:
            raise UnusableModelError("the model was rejected as unfitted or incomplete")
    for row in sorted(rows, key=lambda row: (row.outer_index, row.inner_index)):
        value = row.game_name if row.parameter == "top_games" else row.amount
        entries[row.parameter][row.outer_index].append(value)
    params = {
        name: [
            values if name in MATRIX_PARAMETERS else values[0]
            for values in entries[name].values()
        ]
        for name in PARAMETERS
    }
    params["cluster_personas"] = [
        int(persona) for persona in params["cluster_personas"]
    ]
    return SegmentationModel(**params)


def _version_name(version_path: str) -> str:
    number, _, commit_id = version_path.rpartition("/")[2].split("-")
    return f"v{int(number)}-{commit_id[:8]}"


def _model_not_found_error(path: str, name: str) -> FileNotFoundError:
    return FileNotFoundError(f"no model called {name!r} at {path}")


def _require_kind(kind: str | None) -> None:
    if kind != MODEL_KIND:
        raise UnusableModelError(
            f"expected a {MODEL_KIND} model, found an artifact of kind {kind!r}"
        )
