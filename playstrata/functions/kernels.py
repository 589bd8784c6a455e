"""NumPy kernels for Arrow UDFs, ``mapInArrow`` and ``applyInArrow``.

Each kernel processes one batch, partition or group of bounded size, using matrix operations that
Spark SQL lacks. Spark partitions the input and merges the partial results.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize the kernels with each task, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Maximum number of elements in a temporary matrix.
CHUNK_CELLS = 1 << 22

# A squared distance below this fraction of the point's squared norm is indistinguishable from 0.
CANCELLATION_TOLERANCE = 1e-14

# Scores are scanned several times, so each chunk should fit in the CPU cache.
SCORE_CHUNK_CELLS = 1 << 17

# Well above a score's relative error, so that no tie is lost to rounding.
SCORE_MARGIN = 1e-9

NO_CELL = -1

# Approximate centroid limit for a group of k-means runs that share one matrix multiplication.
CENTROIDS_PER_RUN_GROUP = 128


def distance_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from points (rows) to centres (columns), minus ``|point|**2``."""
    scores = points @ (-2 * centres.T)
    scores += np.square(centres).sum(axis=1)
    return scores


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return distance_scores(points, centres).argmin(axis=1)


def sums_by_label(labels: np.ndarray, rows: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows, grouped by label."""
    return (labels == np.arange(n_labels)[:, None]).astype(float) @ rows


def multiply_matrix_vectors(matrix: np.ndarray, vectors: pa.ListArray) -> pa.ListArray:
    """Multiply the matrix by each vector.

    Terms are accumulated sequentially because BLAS summation order can depend on a row's position
    in the batch. This guarantees bitwise-identical results for equal vectors.
    """
    components = np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(-1, matrix.shape[1]).T
    )
    products = np.zeros((len(matrix), len(vectors)))
    for weights, component in zip(matrix.T, components):
        products += weights[:, None] * component
    return _matrix_to_list_array(products.T)


def co_moments(batches: Batches) -> Batches:
    """Yield the partition's row count, means and centred co-moment for each pair of columns."""
    origin, count, sums, products = None, 0, 0.0, 0.0
    for batch in batches:
        values = _columns_to_matrix(batch.columns)
        # Shift by the first row to remove large offsets from the sums and zero out constant columns.
        origin = values[0] if origin is None else origin
        values = values - origin
        count += len(values)
        sums += values.sum(axis=0)
        products += values.T @ values
    if count:
        i, j = np.triu_indices(len(origin))
        means = origin + sums / count
        yield pa.record_batch(
            {
                "i": i,
                "j": j,
                "rows": np.full(len(i), count),
                "mean_i": means[i],
                "mean_j": means[j],
                "product": products[i, j] - sums[i] * sums[j] / count,
            }
        )


def assignment_sums(batches: Batches, runs: Sequence[tuple]) -> Batches:
    """Perform one k-means assignment step for each run ``(group, centroids, previous centroids)``.

    For each run and cluster, ``sums`` holds the total weight, the weighted sum of squared distances
    to the centroid, the weight of reassigned points, and the weighted coordinate sums.
    """
    run_groups, totals = defaultdict(list), {}
    for run, (group, centroids, prev_centroids) in enumerate(runs):
        run_group = run * len(centroids) // CENTROIDS_PER_RUN_GROUP
        run_groups[group, len(centroids), prev_centroids is None, run_group].append(run)
    for group, weights, points in _split_weighted_groups(batches):
        # Store each coordinate as a contiguous row so later steps vectorize over whole rows.
        coords = np.vstack([points.T, np.ones(len(points))]).copy()
        weights = weights.copy()
        sq_norms = np.square(coords[:-1]).sum(axis=0)
        for (data_group, *_), run_group in run_groups.items():
            if data_group == group:
                run_sums = _run_group_assignment_sums(
                    coords, sq_norms, weights, [runs[run] for run in run_group]
                )
                for run, sums in zip(run_group, run_sums):
                    totals[run] = totals.get(run, 0.0) + sums
    if totals:
        yield pa.record_batch(
            {
                "run": np.concatenate(
                    [np.full(len(sums), run) for run, sums in totals.items()]
                ),
                "cluster": np.concatenate(
                    [np.arange(len(sums)) for sums in totals.values()]
                ),
                "sums": _matrix_to_list_array(np.vstack(list(totals.values()))),
            }
        )


def lowest_tickets(batches: Batches, draws: Sequence[tuple]) -> Batches:
    """Yield a partition's weighted reservoir samples for each draw ``(two random keys, size)``.

    Input rows are ``group, weight, coordinates..., hash``. The points with the smallest sampling
    keys (``ticket``) are kept (Efraimidis and Spirakis, 2006). Kind 0 samples by weight; kind 1
    samples by weight times squared norm, which favours outliers.
    """
    reservoirs = {}
    for group, weights, rows in _split_weighted_groups(batches):
        # The hash has been rounded to a double, but its bit pattern is an equally good hash.
        points = rows[:, :-1]
        hashes = rows[:, -1].copy().view(np.uint64)
        sampling_weights = weights, weights * np.maximum(
            np.square(points).sum(axis=1), CANCELLATION_TOLERANCE
        )
        for draw, (keys, size) in enumerate(draws):
            for kind, key in enumerate(keys):
                sampling_keys = (
                    -np.log(_hash_to_uniform(hashes, key)) / sampling_weights[kind]
                )
                selected = sampling_keys.argpartition(
                    min(size, len(sampling_keys)) - 1
                )[:size]
                samples = np.column_stack([sampling_keys[selected], points[selected]])
                samples = np.vstack(
                    [samples, reservoirs.get((group, draw, kind), samples[:0])]
                )
                reservoirs[group, draw, kind] = samples[samples[:, 0].argsort()[:size]]
    if reservoirs:
        reservoir_ids = np.repeat(
            list(reservoirs), [len(samples) for samples in reservoirs.values()], axis=0
        )
        samples = np.vstack(list(reservoirs.values()))
        columns = [
            *reservoir_ids.T,
            samples[:, 0],
            _matrix_to_list_array(samples[:, 1:]),
        ]
        yield pa.record_batch(
            columns, names=["group", "draw", "kind", "ticket", "point"]
        )


def search_pivot_tree(
    points: np.ndarray, levels: Sequence[tuple], beam_widths: Sequence[int]
) -> np.ndarray:
    """Find each point's nearest leaf pivots by beam search through the pivot tree.

    Each level is ``(pivots, parent cell of each pivot)``. Rows are padded with ``NO_CELL``.
    """
    cells = np.zeros((len(points), 1), np.int32)
    for (pivots, parent_cells), beam_width in zip(levels, beam_widths):
        probes = np.arange(len(points)).repeat(cells.shape[1]), cells.ravel()
        cells = np.full((len(points), beam_width), NO_CELL, np.int32)
        best_scores = np.full(cells.shape, np.inf)
        for rows, pivot_idx, scores in _scores_by_cell(
            points, *probes, pivots, parent_cells
        ):
            # Clamp scores so even a pivot at a non-finite distance ranks ahead of an empty slot.
            scores = np.hstack([best_scores[rows], np.fmin(scores, sys.float_info.max)])
            candidates = np.hstack(
                [cells[rows], np.tile(pivot_idx.astype(np.int32), (len(rows), 1))]
            )
            top_idx = _smallest_per_row(scores, beam_width)
            best_scores[rows] = np.take_along_axis(scores, top_idx, axis=1)
            cells[rows] = np.take_along_axis(candidates, top_idx, axis=1)
    return cells


def nearest_cells(
    points: pa.ListArray, levels: Sequence[tuple], beam_widths: Sequence[int]
) -> pa.Array:
    """Return the list of cells that ``search_pivot_tree`` finds for each point."""
    cells = search_pivot_tree(
        points.flatten().to_numpy().reshape(len(points), -1), levels, beam_widths
    )
    offsets = np.append(0, (cells != NO_CELL).sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, cells[cells != NO_CELL])


def find_nearest_neighbours(queries: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` targets in each query's ``cells`` whose ``place`` is nearest its ``point``."""
    targets = targets.sort_by("lowest_id")
    # Initialize empty slots with sentinels that sort after every target.
    neighbours = np.full((len(queries), k), len(targets))
    distances = np.full((len(queries), k), np.nan)
    if len(queries) and len(targets):
        query_points = _list_array_to_matrix(queries["point"])
        target_points = _list_array_to_matrix(targets["place"])
        sq_norms = np.square(query_points).sum(axis=1)
        cells = queries["cells"].combine_chunks()
        probes = cells.value_parent_indices().to_numpy(), cells.flatten().to_numpy()
        target_cells = targets["cell"].to_numpy()
        for rows, target_idx, scores in _scores_by_cell(
            query_points, *probes, target_points, target_cells
        ):
            # Prune early: most cells contain nothing closer than a query's current neighbours.
            lower_bounds = scores.min(axis=1) + sq_norms[rows] * (1 - SCORE_MARGIN)
            can_improve = ~(
                lower_bounds > np.square(distances[rows, -1]) * (1 + SCORE_MARGIN)
            )
            rows = rows[can_improve]
            nearest = target_idx[
                _smallest_per_row(scores[can_improve], min(k, len(target_idx)))
            ]
            candidate_dists = np.linalg.norm(
                query_points[rows, None] - target_points[nearest], axis=2
            )
            candidates = np.hstack([neighbours[rows], nearest])
            candidate_dists = np.hstack([distances[rows], candidate_dists])
            top_idx = np.lexsort([candidates, candidate_dists])[:, :k]
            neighbours[rows] = np.take_along_axis(candidates, top_idx, axis=1)
            distances[rows] = np.take_along_axis(candidate_dists, top_idx, axis=1)
    is_filled = neighbours < len(targets)
    return pa.table(
        {
            "seed": queries["seed"].take(is_filled.nonzero()[0]),
            "members": targets["members"].take(neighbours[is_filled]),
            "distance": distances[is_filled],
        }
    )


def count_tile_cooccurrences(
    tile: pa.Table, width: int, k: int, min_shared: int
) -> pa.Table:
    """Count the users in a tile who have each pair of a ``left`` and a ``right`` title.

    If the group contains all of the tile's users, the counts are final, so only candidates for a
    title's top ``k`` are emitted. Otherwise all nonzero partial counts are emitted.
    """
    left_block, right_block, shards = (
        tile[name][0].as_py() for name in ("left_block", "right_block", "shards")
    )
    counts = _pair_counts(tile["left"], tile["right"], width)
    views = [(left_block, right_block, counts)]
    if left_block == right_block:
        np.fill_diagonal(counts, 0)
    else:
        views.append((right_block, left_block, counts.T))
    parts = []
    for row_block, column_block, view in views:
        min_count = 1
        if shards == 1:
            min_count = np.maximum(
                np.sort(view, axis=1)[:, [-min(k, width)]], max(min_shared, 1)
            )
        i, j = np.nonzero(view >= min_count)
        parts.append([row_block * width + i, column_block * width + j, view[i, j]])
    return pa.table(
        list(np.hstack(parts)), names=["title_id", "other_id", "shared_players"]
    )


def _hash_to_uniform(hashes: np.ndarray, key: np.uint64) -> np.ndarray:
    """Map each hash to a number in (0, 1) using multiply-shift hashing with a random key."""
    return ((hashes * (key | 1) >> 12) + 0.5) / 2.0**52


def _run_group_assignment_sums(
    coords: np.ndarray, sq_norms: np.ndarray, weights: np.ndarray, runs: Sequence[tuple]
) -> np.ndarray:
    """Compute ``assignment_sums`` on one batch, for runs with the same number of centroids."""
    _, centroids, prev_centroids = zip(*runs)
    k, n_dims = centroids[0].shape
    score_matrix = _build_score_matrix(centroids)
    prev_score_matrix = (
        None if prev_centroids[0] is None else _build_score_matrix(prev_centroids)
    )
    sums = np.zeros((len(runs) * k, 3 + n_dims))
    chunk_size = SCORE_CHUNK_CELLS // (2 * len(sums) + len(coords)) + 1
    for start in range(0, len(weights), chunk_size):
        points, sq_norm, weight = (
            array[..., start : start + chunk_size]
            for array in (coords, sq_norms, weights)
        )
        labels, scores = _lowest_scores(score_matrix @ points, k)
        prev_labels = (
            -1
            if prev_score_matrix is None
            else _lowest_scores(prev_score_matrix @ points, k)[0]
        )
        sq_dists = sq_norm + scores
        costs = weight * sq_dists * (sq_dists > CANCELLATION_TOLERANCE * sq_norm)
        one_hot = (labels[:, None] == np.arange(k, dtype=labels.dtype)[:, None]).astype(
            float
        )
        sums[:, 1] += (one_hot @ costs[:, :, None]).ravel()
        sums[:, 2] += (one_hot @ (weight * (labels != prev_labels))[:, :, None]).ravel()
        weighted_sums = one_hot.reshape(len(sums), -1) @ (points * weight).T
        sums[:, 0] += weighted_sums[:, -1]
        sums[:, 3:] += weighted_sums[:, :-1]
    return sums.reshape(len(runs), k, -1)


def _build_score_matrix(centre_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build the matrix that maps a point with a 1 appended to its ``distance_scores``."""
    centres = np.vstack(centre_sets)
    return np.column_stack([-2 * centres, np.square(centres).sum(axis=1)])


def _lowest_scores(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column-wise argmin (first on ties) and minimum of each block of ``k`` rows."""
    scores = scores.reshape(-1, k, scores.shape[1])
    min_scores = scores.min(axis=1)
    # Vectorized equivalent of ``argmin``, which NumPy would compute one column at a time.
    reversed_idx = np.arange(k, dtype=np.min_scalar_type(k))[::-1, None]
    return (
        k - 1 - ((scores == min_scores[:, None]) * reversed_idx).max(axis=1),
        min_scores,
    )


def _scores_by_cell(
    points: np.ndarray,
    probe_rows: np.ndarray,
    probe_cells: np.ndarray,
    target_points: np.ndarray,
    target_cells: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(point indices, target indices, distance_scores)`` in chunks for each probed cell."""
    targets_by_cell = _positions_by_value(target_cells)
    for cell, probe_idx in _positions_by_value(probe_cells).items():
        if (target_idx := targets_by_cell.get(cell)) is not None:
            centres = target_points[target_idx]
            chunk_size = SCORE_CHUNK_CELLS // len(target_idx) + 1
            for start in range(0, len(probe_idx), chunk_size):
                rows = probe_rows[probe_idx[start : start + chunk_size]]
                yield rows, target_idx, distance_scores(points[rows], centres)


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _smallest_per_row(scores: np.ndarray, count: int) -> np.ndarray:
    if count == 1:
        return scores.argmin(axis=1, keepdims=True)
    return scores.argpartition(count - 1, axis=1)[:, :count]


def _pair_counts(
    left: pa.ChunkedArray, right: pa.ChunkedArray, width: int
) -> np.ndarray:
    """Compute ``left.T @ right`` for sparse binary matrices stored as lists of column indices."""
    left = left.combine_chunks()
    right = right.combine_chunks()
    row_offsets = left.flatten().to_numpy().astype(np.int64) * width
    columns = right.flatten().to_numpy()
    right_sizes = right.value_lengths().to_numpy().astype(np.int64)
    user_idx = np.arange(len(left)).repeat(left.value_lengths().to_numpy())
    sizes = right_sizes[user_idx]
    starts = (right_sizes.cumsum() - right_sizes)[user_idx]

    counts = np.zeros(width * width, np.int64)
    split_idx = np.searchsorted(
        sizes.cumsum(), np.arange(CHUNK_CELLS, sizes.sum(), CHUNK_CELLS)
    )
    for row_offset, size, start in zip(
        *(np.split(array, split_idx) for array in (row_offsets, sizes, starts))
    ):
        right_idx = np.arange(size.sum()) + (start - (size.cumsum() - size)).repeat(
            size
        )
        counts += np.bincount(
            row_offset.repeat(size) + columns[right_idx], minlength=len(counts)
        )
    return counts.reshape(width, width)


def _split_weighted_groups(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split batches of ``group, weight, coordinates...`` into ``(group, weights, points)``."""
    for batch in batches:
        groups = batch.column(0).to_numpy()
        values = _columns_to_matrix(batch.columns[1:])
        for group in np.unique(groups):
            group_rows = values[groups == group]
            yield int(group), group_rows[:, 0], group_rows[:, 1:]


def _columns_to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy().astype(float, copy=False) for column in columns]
    )


def _list_array_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
