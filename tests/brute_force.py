"""Slow, single-machine reference implementations used to verify the Spark algorithms."""

import json
import math
import re
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from playstrata import SegmentationModel
from playstrata.schema import COUNT_MEASURES, MEASURES, TITLE_HOURS

NUMERAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class GroundTruth:
    """A dataset's log, current model and expected per-player results, ordered by user ID."""

    def __init__(self, folder: str):
        self.folder = folder
        self.log = read_table_rows(folder, "activity_log")
        saved_models = {
            name: params for name, _, *params in read_table_rows(folder, "saved_models")
        }
        self.model = SegmentationModel(*saved_models["current"])
        self.users, self.features = features(self.log, self.model.top_games)
        self.points = model_points(self.features, self.model)
        self.personas = model_personas(self.features, self.model)


def read_table_rows(folder: str, table: str) -> list[tuple]:
    rows = pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def number(text: object) -> float | None:
    if isinstance(text, str) and NUMERAL.fullmatch(text) and math.isfinite(float(text)):
        return float(text)
    return None


def top_titles(log: list[tuple], count: int) -> list[str]:
    hours = defaultdict(float)
    for _, title, behavior, value, *_ in log:
        if behavior == "play" and title is not None:
            hours[title] += number(value) or 0.0
    return sorted(hours, key=lambda title: (-hours[title], title))[:count]


def features(log: list[tuple], titles: list[str]) -> tuple[list[int], np.ndarray]:
    """Return the sorted player IDs and the corresponding feature matrix."""
    plays = defaultdict(list)
    purchases = defaultdict(set)
    for user, title, behavior, value, *_ in log:
        if user is not None and behavior == "play":
            plays[user].append((title, number(value) or 0.0))
        elif behavior == "purchase" and title is not None:
            purchases[user].add(title)
    rows = []
    for user in sorted(plays):
        hours = [h for _, h in plays[user]]
        n_owned = len(purchases[user])
        rows.append(
            [
                sum(hours),
                np.mean(hours),
                max(hours),
                len(hours),
                n_owned,
                len(hours) / max(n_owned, 1),
            ]
            + [
                sum(h for played_title, h in plays[user] if played_title == title)
                for title in titles
            ]
        )
    return sorted(plays), np.array(rows, dtype=float)


def yeo_johnson(x: np.ndarray, power: float) -> np.ndarray:
    result = np.empty_like(x)
    for mask, sign, exponent in ((x >= 0, 1, power), (x < 0, -1, 2 - power)):
        logs = np.log1p(sign * x[mask])
        result[mask] = sign * (
            np.expm1(exponent * logs) / exponent if exponent else logs
        )
    return result


def log_likelihood(x: np.ndarray, power: float) -> np.longdouble:
    x = x.astype(np.longdouble)
    jacobian = (power - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()
    return -len(x) / 2 * np.log(yeo_johnson(x, power).var()) + jacobian


def best_lambda(x: np.ndarray) -> float:
    if x.min() == x.max():
        return 1.0
    low, high = -1.0, 1.0
    while log_likelihood(x, low) > log_likelihood(x, low + 0.01):
        low *= 2
    while log_likelihood(x, high) > log_likelihood(x, high - 0.01):
        high *= 2
    for _ in range(45):
        mid = (low + high) / 2
        step = 1e-5 * max(1, abs(mid))
        is_increasing = log_likelihood(x, mid + step) > log_likelihood(x, mid - step)
        low, high = (mid, high) if is_increasing else (low, mid)
    return (low + high) / 2


def transform(matrix: np.ndarray, lambdas: list[float]) -> np.ndarray:
    return np.column_stack(
        [yeo_johnson(x, power) for x, power in zip(matrix.T, lambdas)]
    )


def scales(matrix: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1.0)


def principal_axes(
    matrix: np.ndarray, target_variance: float = 0.85
) -> tuple[np.ndarray, np.ndarray]:
    """Return the retained principal components and their explained variance ratios."""
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = int(np.argmax(variance_ratios.cumsum() > target_variance)) + 1
    return components[:n_components], variance_ratios[:n_components]


def standardised(matrix: np.ndarray, correct_skew: bool = True) -> np.ndarray:
    if correct_skew:
        matrix = transform(matrix, [best_lambda(x) for x in matrix.T])
    return (matrix - matrix.mean(axis=0)) / scales(matrix)


def fitted_points(matrix: np.ndarray, correct_skew: bool = True) -> np.ndarray:
    z = standardised(matrix, correct_skew)
    return z @ principal_axes(z)[0].T


def z_scores(matrix: np.ndarray, model) -> np.ndarray:
    return (transform(matrix, model.lambdas) - model.means) / model.scales


def model_points(matrix: np.ndarray, model) -> np.ndarray:
    return z_scores(matrix, model) @ np.array(model.components).T


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return np.square(points[:, None] - np.array(centroids)).sum(axis=2)


def nearest_centroids(points: np.ndarray, centroids) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def model_personas(matrix: np.ndarray, model) -> np.ndarray:
    return np.array(model.cluster_personas)[
        nearest_centroids(model_points(matrix, model), model.centroids)
    ]


def lloyd(points: np.ndarray, centroids) -> tuple[np.ndarray, np.ndarray]:
    centroids = np.array(centroids, dtype=float)
    labels = None
    while not np.array_equal(labels, labels := nearest_centroids(points, centroids)):
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids, labels


def best_kmeans(points: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """Return the cost and centroids of the best of 20 converged k-means++ runs."""
    rng, runs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = [points[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
            )
        centroids, _ = lloyd(points, centroids)
        runs.append((squared_distances(points, centroids).min(axis=1).sum(), centroids))
    return min(runs, key=lambda run: run[0])


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, slack: float | None
) -> None:
    """Assert k-means convergence and a cost within relative ``slack`` of the best known, if set."""
    clusters = np.unique(labels)
    distances = squared_distances(
        points, [points[labels == c].mean(axis=0) for c in clusters]
    )
    assert (clusters[distances.argmin(axis=1)] == labels).mean() >= 0.99
    if slack is not None:
        cost = distances[
            np.arange(len(points)), np.searchsorted(clusters, labels)
        ].sum()
        assert cost <= (1 + slack) * best_kmeans(points, len(clusters))[0] + 1e-9


def personas(matrix: np.ndarray, labels: np.ndarray) -> dict[int, int]:
    medians = {
        int(c): np.median(matrix[labels == c], axis=0) for c in np.unique(labels)
    }
    cluster_personas = dict.fromkeys(medians, 3)
    for persona, columns in enumerate(([0, 4], [4], [2])):
        scores = {cluster: row[columns].prod() for cluster, row in medians.items()}
        best_cluster = max(scores, key=scores.get)
        cluster_personas[best_cluster] = persona
        del medians[best_cluster]
    return cluster_personas


def validate_body(body: str | None) -> tuple[str, list | None, dict | None]:
    """Return a request's errors, measures and hours by title. The last two are None if invalid."""
    try:
        payload = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "body", None, None

    errors, measures = [], []
    for name in MEASURES:
        value = number(payload.get(name))
        if value is not None and name in COUNT_MEASURES:
            exact = Decimal(payload[name].strip())
            value = int(exact) if exact == int(exact) and exact < 2**63 else None
        if value is None or value < 0:
            errors.append(name)
        measures.append(value)
    raw_hours = payload.get(TITLE_HOURS, {})
    hours = (
        {key: number(text) for key, text in raw_hours.items()}
        if isinstance(raw_hours, dict)
        else None
    )
    if hours is None or None in hours.values():
        errors.append(TITLE_HOURS)
    return (",".join(errors), None, None) if errors else ("", measures, hours)


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
