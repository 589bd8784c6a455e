"""The fitted segmentation model: a few hundred parameters that jobs embed in their query plans."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from playstrata import schema


class UnusableModelError(ValueError):
    """Raised when an artifact is not a complete, fitted segmentation model."""


@dataclass(frozen=True)
class SegmentationModel:
    """The fitted parameters needed to assign a persona to a feature row.

    Each feature is converted to a z-score using its Yeo-Johnson ``lambda``, ``mean`` and ``scale``.
    The z-scores are projected onto ``components``, the nearest of ``centroids`` gives the raw
    cluster, and ``cluster_personas`` maps raw clusters to persona ids. ``origins`` are the
    transforms' reference points; they default to 0, which gives the standard transform.

    Parameters are validated on construction: missing, inconsistent or invalid values raise
    ``UnusableModelError``.
    """

    top_games: Sequence[str]
    lambdas: Sequence[float]
    means: Sequence[float]
    scales: Sequence[float]
    components: Sequence[Sequence[float]]
    centroids: Sequence[Sequence[float]]
    cluster_personas: Sequence[int]
    origins: Sequence[float] = ()

    def __post_init__(self) -> None:
        missing = [
            name
            for name, values in vars(self).items()
            if not values and name != "origins"
        ]
        if missing:
            raise UnusableModelError(
                f"the model is not fitted: it has no {', '.join(missing)}"
            )

        n_features = len(self.feature_columns)
        object.__setattr__(self, "origins", self.origins or [0.0] * n_features)
        for name, vectors, expected_length in (
            ("lambdas", [self.lambdas], n_features),
            ("origins", [self.origins], n_features),
            ("means", [self.means], n_features),
            ("scales", [self.scales], n_features),
            ("every component", self.components, n_features),
            ("every centroid", self.centroids, len(self.components)),
            ("cluster_personas", [self.cluster_personas], len(self.centroids)),
        ):
            if any(len(vector) != expected_length for vector in vectors):
                raise UnusableModelError(f"{name} must have {expected_length} entries")
            if not all(
                value is not None and math.isfinite(value) for value in chain(*vectors)
            ):
                raise UnusableModelError(f"{name} must hold finite numbers")
        if min(self.scales) <= 0:
            raise UnusableModelError("scales must be above 0")

    @property
    def feature_columns(self) -> list[str]:
        return schema.feature_columns(len(self.top_games))

    @property
    def z_columns(self) -> list[str]:
        return schema.z_columns(len(self.lambdas))

    @property
    def point_columns(self) -> list[str]:
        return schema.point_columns(len(self.components))
