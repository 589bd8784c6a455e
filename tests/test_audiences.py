"""Control groups, lookalikes and titles played together."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata.definitions import get_job_sql
from playstrata.operators import neighbours, titles
from playstrata.plans.titles import titles_played_together
from playstrata.sources.workspace import small_table
from tests.helpers import assert_same_table, counting_rows_shuffled, run_sql

AXES = ["a", "b", "c", "d", "e", "f"]


def make_players(spark, points, first_id=0):
    rows = [(first_id + i, 1, *point) for i, point in enumerate(points.tolist())]
    ddl = "user_id bigint, persona_id int, " + ", ".join(
        f"{axis} double" for axis in AXES
    )
    return small_table(spark, rows, ddl)


@pytest.mark.parametrize("levels", [1, 2])
def test_approximate_neighbours_are_close_to_brute_force(
    spark, as_if_large, monkeypatch, levels
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 20)
    monkeypatch.setattr(neighbours, "PROBES_PER_GROUP", 300)
    monkeypatch.setattr(neighbours, "MAX_FANOUT", 1024 if levels == 1 else 32)
    rng = np.random.default_rng(0)
    candidate_points = np.vstack([np.zeros((4000, 6)), rng.normal(size=(8000, 6))])
    seed_points = np.vstack([np.zeros((400, 6)), rng.normal(size=(300, 6)) + 1])

    neighbours_df = neighbours.nearest_neighbours(
        make_players(spark, seed_points, first_id=10**6),
        make_players(spark, candidate_points),
        AXES,
    )
    rows = np.array(sorted(neighbours_df.collect())).reshape(len(seed_points), 5, 5)
    distances = np.array(
        [np.linalg.norm(candidate_points - point, axis=1) for point in seed_points]
    )

    neighbour_ids = rows[:, :, 2].astype(int)
    assert rows[:, :, 4] == pytest.approx(
        np.take_along_axis(distances, neighbour_ids, axis=1)
    )
    assert (rows[:400, :, 2] == np.arange(5)).all()
    assert (rows[400:, :, 4] <= 1.1 * np.sort(distances)[400:, :5]).mean() >= 0.97


@pytest.mark.parametrize("fanout", [1024, 32])
def test_seeds_are_not_shuffled_once_per_probed_cell(
    spark, tmp_path, monkeypatch, fanout
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 10)
    monkeypatch.setattr(neighbours, "MAX_FANOUT", fanout)
    seed_points, candidate_points = np.random.default_rng(0).normal(size=(2, 3000, 6))
    seeds_df = make_players(spark, seed_points, first_id=10**6)
    candidates_df = make_players(spark, candidate_points)
    with counting_rows_shuffled(spark, tmp_path / "events") as rows_shuffled:
        rows = neighbours.nearest_neighbours(
            seeds_df, candidates_df, AXES, k=1
        ).collect()
    assert len(rows) == len(seed_points)
    # Each seed probes 42 cells.
    assert rows_shuffled() < 20 * len(seed_points)


def test_distance_ties_across_cells_are_broken_by_id(spark):
    seeds_df = make_players(spark, np.zeros((1, 6)), 100)
    candidates_df = make_players(spark, np.vstack([np.eye(6), -np.eye(6)]))
    actual = sorted(
        neighbours.nearest_neighbours(seeds_df, candidates_df, AXES, k=2).collect()
    )
    assert actual == [(100, 1, 0, 1, 1.0), (100, 2, 1, 1, 1.0)]


@pytest.mark.parametrize("candidates", [0, 2])
def test_returns_all_candidates_when_fewer_than_k(spark, candidates):
    seeds_df = make_players(spark, np.eye(6), 100)
    candidates_df = make_players(spark, np.ones((candidates, 6)))
    assert (
        neighbours.nearest_neighbours(seeds_df, candidates_df, AXES).count()
        == 6 * candidates
    )


@pytest.mark.parametrize("entries_per_shard", [70, 10**6])
def test_shared_player_counts_are_summed_across_tiles(
    spark, awkward_data, monkeypatch, entries_per_shard
):
    monkeypatch.setattr(titles, "TITLES_PER_BLOCK", 13)
    monkeypatch.setattr(titles, "ENTRIES_PER_SHARD", entries_per_shard)
    monkeypatch.setattr(titles.kernels, "CHUNK_CELLS", 50)
    expected = run_sql(awkward_data, get_job_sql("titles_played_together"))
    assert_same_table(titles_played_together(spark, awkward_data), expected)
