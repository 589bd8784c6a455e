"""Multi-start Euclidean k-means in a few passes over the data.

Fitting 20 starts sequentially takes hundreds of passes. Here all starts share each pass:

1. Duplicate points are merged into one weighted row.
2. As in k-means|| (Bahmani et al., VLDB 2012), every start samples its own bounded set of
   candidate centroids (anchors). One pass draws all samples, and another replaces each candidate
   with the mean and weight of the points nearest to it.
3. Every start is initialized with k-means++ on its candidates.
4. Lloyd's algorithm runs on all points. Each pass advances every run that has not yet converged.

Runs may differ in seed, in cluster count and in the group of points they work on.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, xxhash64

from playstrata.functions import formulas, kernels
from playstrata.operators.ranking import top_k_rows_per_group
from playstrata.sources.workspace import cached, materialize

DEFAULT_CLUSTERS = 4
DEFAULT_STARTS = 20
DEFAULT_SEED = 42
MAX_ITERATIONS = 300

MIN_CANDIDATES_PER_SAMPLE = 48
GLOBAL_GROUP = 0

# Up to this many partial sums are collected directly; more are aggregated with a shuffle first.
MAX_UNMERGED_SUMS = 1024

# A run has converged when a pass reassigns at most this fraction of the points, and no centroid's
# squared shift exceeds this fraction of the within-cluster variance per coordinate.
MOVED_TOLERANCE = 1e-3
STEP_TOLERANCE = 1e-4

SUMS_SCHEMA = "run bigint, cluster bigint, sums array<double>"
SAMPLE_SCHEMA = (
    "group bigint, draw bigint, kind bigint, ticket double, point array<double>"
)


class InitSample(NamedTuple):
    """Parameters for sampling the candidate centroids of one seed and start."""

    seed: int
    start: int
    size: int

    def random(self) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.start])


class ClusteringSpec(NamedTuple):
    """Parameters for one clustering: the best of ``starts`` runs on the points of ``group``."""

    n_clusters: int = DEFAULT_CLUSTERS
    starts: int = DEFAULT_STARTS
    seed: int = DEFAULT_SEED
    group: int = GLOBAL_GROUP

    @property
    def draws(self) -> list[InitSample]:
        size = max(MIN_CANDIDATES_PER_SAMPLE, 2 * self.n_clusters)
        return [InitSample(self.seed, start, size) for start in range(self.starts)]


@dataclass(frozen=True)
class Clustering:
    """Centroids and the statistics from assigning each point in a group to its nearest centroid."""

    group: int
    centroids: np.ndarray
    sizes: np.ndarray
    member_means: np.ndarray
    cost: float
    moved: int

    @property
    def total_scatter(self) -> float:
        """The total sum of squared distances from all points to their global mean."""
        global_mean = np.average(self.member_means, axis=0, weights=self.sizes)
        sq_distances = np.square(self.member_means - global_mean).sum(axis=1)
        return self.cost + float(self.sizes @ (sq_distances - self.squared_steps))

    @property
    def squared_steps(self) -> np.ndarray:
        return np.square(self.member_means - self.centroids).sum(axis=1)

    @property
    def is_settled(self) -> bool:
        n_points = self.sizes.sum()
        variance = self.cost / (n_points * self.centroids.shape[1])
        return not self.moved or (
            self.moved <= MOVED_TOLERANCE * n_points
            and self.squared_steps.max() <= STEP_TOLERANCE * variance
        )


class PointCloud:
    """Distinct points with their weights, cached on the executors. See ``point_cloud``."""

    def __init__(
        self, weighted_points: DataFrame, n_partitions: int, columns: Sequence[str]
    ):
        self._weighted = weighted_points
        self._partitions = n_partitions
        self._columns = list(columns)
        # Weighted candidate centroids that summarize a group, keyed by sample and group.
        self._anchors: dict[InitSample, dict[int, tuple[np.ndarray, np.ndarray]]] = {}

    @property
    def groups(self) -> list[int]:
        return sorted(
            group for (group,) in self._weighted.select("group").distinct().collect()
        )

    def supports(self, spec: ClusteringSpec) -> bool:
        """Return whether the spec's group has enough distinct points for its cluster count."""
        self._draw_anchors(spec.draws)
        candidate_sets = (
            self._anchors[sample].get(spec.group) for sample in spec.draws
        )
        return all(
            candidates and len(candidates[0]) >= spec.n_clusters
            for candidates in candidate_sets
        )

    def cluster(self, specs: Sequence[ClusteringSpec]) -> list[Clustering]:
        """Return the lowest-cost run with no empty clusters for each spec."""
        valid_runs = [
            [run for run in runs if run.sizes.all()] for runs in self.run_starts(specs)
        ]
        if not all(valid_runs):
            raise ValueError("every start left a cluster empty")
        return [min(runs, key=lambda run: run.cost) for runs in valid_runs]

    def run_starts(self, specs: Sequence[ClusteringSpec]) -> list[list[Clustering]]:
        """Run every start of each spec until it converges or reaches ``MAX_ITERATIONS``."""
        self._draw_anchors([sample for spec in specs for sample in spec.draws])
        runs = self._assign(
            [(spec.group, start, None) for spec in specs for start in self.starts(spec)]
        )
        for _ in range(MAX_ITERATIONS):
            unconverged = [i for i, run in enumerate(runs) if not run.is_settled]
            if not unconverged:
                break
            for i, run in zip(unconverged, self._step([runs[i] for i in unconverged])):
                runs[i] = run
        run_iter = iter(runs)
        return [[next(run_iter) for _ in range(spec.starts)] for spec in specs]

    def starts(self, spec: ClusteringSpec) -> list[np.ndarray]:
        """Return the initial centroids for each of the spec's starts."""
        if not self.supports(spec):
            raise ValueError(f"{spec.n_clusters} clusters need as many distinct points")
        return [
            _seed_centroids(
                *self._anchors[sample][spec.group], spec.n_clusters, sample.random()
            )
            for sample in spec.draws
        ]

    def refine(self, centroids: Sequence[Sequence[float]]) -> Clustering:
        """Run Lloyd's algorithm from the given centroids until no point changes cluster."""
        [run] = self._assign([(GLOBAL_GROUP, np.array(centroids, dtype=float), None)])
        for _ in range(MAX_ITERATIONS):
            if not run.moved:
                break
            [run] = self._step([run])
        return run

    def _step(self, runs: Sequence[Clustering]) -> list[Clustering]:
        return self._assign(
            [(run.group, run.member_means, run.centroids) for run in runs]
        )

    def _assign(self, runs: Sequence[tuple]) -> list[Clustering]:
        """Assign all points in one pass, for runs of ``(group, centroids, previous centroids)``."""
        if not runs:
            return []
        width = 3 + len(self._columns)
        partial_sums = self._weighted.mapInArrow(
            partial(kernels.assignment_sums, runs=runs), SUMS_SCHEMA
        )
        totals = [np.zeros((len(centroids), width)) for _, centroids, _ in runs]
        if self._partitions * sum(map(len, totals)) > MAX_UNMERGED_SUMS:
            sum_expr = formulas.array_expr(f"sum(sums[{i}])" for i in range(width))
            partial_sums = partial_sums.groupBy("run", "cluster").agg(expr(sum_expr))
        for run, cluster, sums in partial_sums.collect():
            totals[run][cluster] += sums
        return [
            _build_clustering(group, centroids, t)
            for (group, centroids, _), t in zip(runs, totals)
        ]

    def _draw_anchors(self, requested_samples: Sequence[InitSample]) -> None:
        """Draw candidate centroids for uncached samples, covering all groups in two passes."""
        samples = sorted(set(requested_samples) - set(self._anchors))
        if not samples:
            return
        sample_params = [
            (s.random().integers(2**64, size=2, dtype=np.uint64), s.size)
            for s in samples
        ]
        # Hash single-precision coordinates to ignore rounding differences from summation order.
        point_hash = xxhash64(array(*self._columns).cast("array<float>"))
        local_samples = self._weighted.select("*", point_hash).mapInArrow(
            partial(kernels.lowest_tickets, draws=sample_params), SAMPLE_SCHEMA
        )
        max_size = max(sample.size for sample in samples)
        ranked = top_k_rows_per_group(
            local_samples, ["group", "draw", "kind"], ["ticket", "point"], max_size
        )

        candidates = defaultdict(set)
        for row in ranked.toArrow().to_pylist():
            if row["rank"] <= samples[row["draw"]].size:
                candidates[samples[row["draw"]], row["group"]].add(tuple(row["point"]))
        runs = [
            (group, np.array(sorted(points)), None)
            for (_, group), points in candidates.items()
        ]
        self._anchors |= {sample: {} for sample in samples}
        for (sample, group), result in zip(candidates, self._assign(runs)):
            non_empty = result.sizes > 0
            self._anchors[sample][group] = (
                result.member_means[non_empty],
                result.sizes[non_empty],
            )


@contextmanager
def point_cloud(
    points: DataFrame, columns: Sequence[str], group: str | None = None
) -> Iterator[PointCloud]:
    """Prepare ``columns`` of ``points`` for clustering, optionally per integer ``group`` column."""
    group_key = col(group) if group else lit(GLOBAL_GROUP)
    weighted_points = materialize(
        points.groupBy(group_key.cast("bigint").alias("group"), *columns)
        .agg(count("*").alias("weight"))
        .select("group", "weight", *columns)
    )
    n_partitions = weighted_points.rdd.getNumPartitions()
    with cached(weighted_points):
        yield PointCloud(weighted_points, n_partitions, columns)


def _build_clustering(
    group: int, centroids: np.ndarray, totals: np.ndarray
) -> Clustering:
    sizes, costs, reassigned = totals[:, :3].T
    # An empty cluster keeps its current centroid.
    means = np.divide(
        totals[:, 3:], sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )
    return Clustering(
        group,
        centroids,
        sizes.astype(int),
        means,
        float(costs.sum()),
        int(reassigned.sum()),
    )


def _seed_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ and then Lloyd's algorithm on the weighted candidates."""
    selected = []
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(n_clusters):
        sampling_weights = weights * min_sq_distances if selected else weights
        n_trials = 2 + int(np.log(n_clusters)) if selected else 1
        trial_ids = rng.choice(
            len(points), size=n_trials, p=sampling_weights / sampling_weights.sum()
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, np.square(points - points[trial_ids, None]).sum(axis=2)
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        selected.append(trial_ids[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]

    centroids, labels = points[selected], None
    weighted_points = np.column_stack([weights, points * weights[:, None]])
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = kernels.nearest_centre(points, centroids)
        sums = kernels.sums_by_label(labels, weighted_points, n_clusters)
        if np.array_equal(labels, previous_labels) or not sums[:, 0].all():
            break
        centroids = sums[:, 1:] / sums[:, :1]
    return centroids
