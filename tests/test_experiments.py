"""Jobs that refit the model with different hyperparameters, and its surrogate decision rules."""

import numpy as np
import pandas as pd
import pytest

from playstrata.plans import experiments
from playstrata.plans.persona_reports import persona_rules
from playstrata.schema import MEASURES
from tests import brute_force, edge_data
from tests.helpers import to_pandas_by_user


@pytest.fixture(scope="module")
def two_kinds_of_player(tmp_path_factory):
    log = [
        (user, "Alpha", "play", "1" if user < 3 else "1.25", "0") for user in range(7)
    ]
    return edge_data.write_all(tmp_path_factory.mktemp("two"), activity_log=log)


def test_choose_cluster_count(spark, truth):
    rows = sorted(experiments.choose_cluster_count(spark, truth.folder).collect())
    n = len(truth.points)
    scatter = len(truth.points) * truth.points.var(axis=0).sum()
    assert [row.n_clusters for row in rows] == [2, 3, 4, 5, 6, 7, 8]
    for (
        k,
        player_count,
        total_scatter,
        cost,
        min_cluster_size,
        calinski_harabasz,
    ) in rows:
        assert (player_count, total_scatter) == pytest.approx(
            (n, scatter)
        ) and min_cluster_size >= 1
        assert cost <= 1.05 * brute_force.best_kmeans(truth.points, k)[0]
        assert calinski_harabasz == pytest.approx(
            ((scatter - cost) / (k - 1)) / (cost / (n - k))
        )


def test_skips_cluster_counts_above_distinct_point_count(spark, two_kinds_of_player):
    [row] = experiments.choose_cluster_count(spark, two_kinds_of_player).collect()
    assert (row.n_clusters, row.cost, row.smallest_cluster, row.separation) == (
        2,
        0,
        3,
        None,
    )


def test_sweep_equals_separate_fits(spark, truth):
    rows = experiments.sweep_vocabulary_and_variance(spark, truth.folder).collect()
    plays = [
        (t, brute_force.number(v) or 0) for _, t, b, v, _ in truth.log if b == "play"
    ]
    total_hours = sum(hours for title, hours in plays if title is not None)
    expected = []
    for vocab_size in (10, 20, 40):
        titles = brute_force.top_titles(truth.log, vocab_size)
        coverage = (
            100 * sum(hours for title, hours in plays if title in titles) / total_hours
        )
        z = brute_force.standardised(brute_force.features(truth.log, titles)[1])
        for target in (75, 85, 95):
            _, variance_ratios = brute_force.principal_axes(z, target / 100)
            expected.append(
                (
                    vocab_size,
                    target,
                    6 + len(titles),
                    coverage,
                    len(variance_ratios),
                    variance_ratios.sum(),
                )
            )
    assert np.array(sorted(rows)) == pytest.approx(np.array(expected))


def test_seed_stability(spark, truth):
    rows = to_pandas_by_user(experiments.seed_stability(spark, truth.folder))
    assert sorted(rows.seed.unique()) == [42, 43, 44, 45, 46]
    agreement_counts = rows.groupby(["user_id", "persona_id"]).seed.transform("size")
    assert (rows.agreeing_runs == agreement_counts).all()
    for _, run in rows.groupby("seed"):
        personas = run.persona_id.to_numpy()
        assert brute_force.personas(truth.features, personas) == {
            0: 0,
            1: 1,
            2: 2,
            3: 3,
        }
        brute_force.assert_good_clustering(truth.points, personas, slack=None)
        assert (run.saved_persona_id == truth.personas).all()


def test_compare_scalings(spark, truth):
    rows = to_pandas_by_user(experiments.compare_scalings(spark, truth.folder))
    _, matrix = brute_force.features(truth.log, brute_force.top_titles(truth.log, 20))
    for scaling in ("power", "plain"):
        run = rows[rows.scaling == scaling]
        points = brute_force.fitted_points(matrix, correct_skew=scaling == "power")
        assert set(run.n_components) == {points.shape[1]}
        assert brute_force.personas(matrix, run.persona_id.to_numpy()) == {
            0: 0,
            1: 1,
            2: 2,
            3: 3,
        }
        brute_force.assert_good_clustering(
            points, run.persona_id.to_numpy(), slack=0.05
        )
        assert (
            run.persona_players == run.groupby("persona_id").user_id.transform("size")
        ).all()


def test_persona_subsegments(spark, truth, tmp_path):
    rows = to_pandas_by_user(
        experiments.persona_subsegments(spark, truth.folder, tmp_path)
    )
    assert (rows.persona_id == truth.personas).all()
    for persona, members in rows.groupby("persona_id"):
        points = truth.points[truth.personas == persona]
        brute_force.assert_good_clustering(
            points, members.subsegment.to_numpy(), slack=0.05
        )
        sort_keys = [
            (-len(group), group.user_id.min())
            for _, group in members.groupby("subsegment")
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and members.subsegment.max() == len(sort_keys) - 1
        )

    centroid_rows = spark.read.parquet(f"{tmp_path}/centroids").collect()
    centroids = {
        (row.persona_id, row.subsegment): row.centroid for row in centroid_rows
    }
    assigned_centroids = np.array(
        [centroids[key] for key in zip(rows.persona_id, rows.subsegment)]
    )
    means = (
        pd.DataFrame(truth.points)
        .groupby([rows.persona_id, rows.subsegment])
        .transform("mean")
    )
    assert assigned_centroids == pytest.approx(means.to_numpy())
    distances = np.square(truth.points - assigned_centroids).sum(axis=1)
    assert rows.squared_distance.to_numpy() == pytest.approx(distances)


def test_persona_with_two_distinct_points_has_two_subsegments(
    spark, two_kinds_of_player
):
    rows = to_pandas_by_user(
        experiments.persona_subsegments(spark, two_kinds_of_player)
    )
    assert rows.subsegment.tolist() == [1, 1, 1, 0, 0, 0, 0]


def count_greedy_tree_correct(
    measures: np.ndarray, labels: np.ndarray, depth: int
) -> int:
    """Count the labels predicted correctly by an exact, greedy Gini decision tree."""
    splits = [
        column <= value for column in measures.T for value in np.unique(column)[:-1]
    ]
    if not depth or not splits:
        return np.bincount(labels).max()

    def weighted_purity(mask: np.ndarray) -> float:
        return np.square(np.bincount(labels[mask])).sum() / mask.sum()

    left = max(splits, key=lambda mask: weighted_purity(mask) + weighted_purity(~mask))
    return sum(
        count_greedy_tree_correct(measures[mask], labels[mask], depth - 1)
        for mask in (left, ~left)
    )


def test_persona_rules(spark, truth):
    rules = sorted(persona_rules(spark, truth.folder).collect())
    players = pd.DataFrame(truth.features[:, :6], columns=MEASURES)
    rule_masks = [players.eval(rule.conditions).to_numpy() for rule in rules]

    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 8
    assert (sum(rule_masks) == 1).all()
    for rule, mask in zip(rules, rule_masks):
        persona_counts = np.bincount(truth.personas[mask])
        assert rule.conditions.count(" and ") <= 2
        assert rule[2:] == (persona_counts.argmax(), mask.sum(), persona_counts.max())
    baseline_correct = count_greedy_tree_correct(
        players.to_numpy(), truth.personas, depth=3
    )
    assert sum(rule.correct_players for rule in rules) >= baseline_correct - 0.02 * len(
        players
    )


def test_single_persona_yields_unconditional_rule(spark, two_kinds_of_player):
    [rule] = persona_rules(spark, two_kinds_of_player).collect()
    assert (rule.conditions, rule.players, rule.correct_players) == ("", 7, 7)
