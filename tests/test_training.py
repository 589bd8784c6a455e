"""End-to-end tests for model training and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from playstrata import Inputs, UnusableModelError, load_model, save_model
from playstrata.cli import build_parser, get_jobs, main
from playstrata.ml import PlayerSegmentation
from playstrata.operators.scoring import with_z_scores
from playstrata.operators.training import TrainingSettings, fit_log
from playstrata.personas import DEFAULT_CATALOGUE
from playstrata.plans import scoring, training
from playstrata.schema import MEASURES
from playstrata.sources.models import default_model_path
from tests import brute_force, edge_data
from tests.helpers import to_pandas_by_user, make_log, write_tables


def make_clustered_log() -> list[tuple]:
    """Build a log of 400 users in four distinct clusters, with persona id ``user_id // 100``."""
    rows = []
    for user in range(400):
        cluster, i = divmod(user, 100)
        purchased, played, base, spread = [
            (range(50 + i % 10), range(12), 80, 40),
            (range(25 + i % 10), range(12, 17), 10, 10),
            (range(100, 103), range(100, 103), 400, 100),
            ([40 + i % 20], [40 + i % 20], 1, 3),
        ][cluster]
        rows += [(user, f"T{t:02d}", "purchase", 1.0) for t in purchased]
        rows += [
            (user, f"T{t:02d}", "play", float(base + (i + 7 * t) % spread))
            for t in played
        ]
    return rows


def assert_trained_well(players, matrix):
    clusters = players.raw_cluster.to_numpy()
    assert set(clusters) == {0, 1, 2, 3}
    brute_force.assert_good_clustering(
        brute_force.fitted_points(matrix), clusters, slack=0.02
    )
    cluster_personas = brute_force.personas(matrix, clusters)
    assert players.persona_id.tolist() == [
        cluster_personas[cluster] for cluster in clusters
    ]


def test_cli_trains_on_csv_and_scores_with_saved_model(spark, tmp_path, capsys):
    log, model, scored = (
        str(tmp_path / name) for name in ("log.csv", "model", "scored")
    )
    (tmp_path / "log.csv").write_text(
        "".join("{},{},{},{},0\n".format(*r) for r in make_clustered_log())
    )

    assert (
        main(["train_from_csv", "--csv", log, "--output", model, "--n-top-games", "18"])
        == 0
    )
    assert "|10900|400|24|" in capsys.readouterr().out.replace(" ", "")
    assert main(["score_log", "--log", log, "--model", model, "--output", scored]) == 0

    players = to_pandas_by_user(spark.read.parquet(f"{scored}/players"))
    assert (players.persona_id == players.user_id // 100).all()
    assert players.persona[0] == DEFAULT_CATALOGUE[0].name and "game_17" in players


def test_cli_reports_missing_input_without_saving_model(spark, tmp_path, capsys):
    args = ["--csv", str(tmp_path / "absent.csv"), "--output", str(tmp_path / "model")]
    assert main(["train_from_csv", *args]) == 1
    assert "no input at" in capsys.readouterr().err
    assert not (tmp_path / "model").exists()


def test_default_model_is_used_for_scoring_and_preserved_on_invalid_input(
    spark, tmp_path, caplog, capsys
):
    log = tmp_path / "log.csv"
    malformed_log = tmp_path / "four_columns.csv"
    log.write_text(
        "cut,short\n"
        + "".join("{},{},{},{},0\n".format(*r) for r in make_clustered_log())
    )
    malformed_log.write_text("1,Alpha,play,2.5\n")
    assert main(["train_from_csv", "--csv", str(log)]) == 0
    assert "loaded 10900 log lines and left out 1" in caplog.text
    assert f"saved the model at {default_model_path(spark)}" in caplog.text

    for command in ("train_from_csv --csv", "read_log_csv --csv", "score_log --log"):
        assert main([*command.split(), str(malformed_log)]) == 1
        assert "five fields" in capsys.readouterr().err
    players = to_pandas_by_user(scoring.score_log(spark.newSession(), Inputs(log=log)))
    assert len(players) == 400 and (players.persona_id == players.user_id // 100).all()


def test_train_and_serve_scores_players_and_requests_on_first_run(spark, tmp_path):
    lines = [
        (n, "log.csv", "{},{},{},{},0".format(*row))
        for n, row in enumerate(make_clustered_log())
    ]
    user_300_body = edge_data.body(
        {"T40": 2}, **dict(zip(MEASURES, [2, 2, 2, 1, 1, 1]))
    )
    bodies = [(1, user_300_body), (1, user_300_body), (2, "{}")]
    requests = [(n, None, None, edge_data.START, body) for n, body in bodies]
    folder = write_tables(tmp_path, log_lines=lines, profile_requests=requests)
    assert sorted(training.train_and_serve(spark, folder).collect()) == [
        *[("log", user, user // 100) for user in range(400)],
        ("request", 1, 3),
        ("request", 2, None),
    ]


def test_every_job_is_a_subcommand():
    parser = build_parser()
    assert all(parser.parse_args([name]).job == name for name in get_jobs())
    assert parser.parse_args(["choose_cluster_count", "--counts", "3", "5"]).counts == [
        3,
        5,
    ]


def test_ml_pipeline_fits_saves_and_predicts(spark, tmp_path):
    log_df = make_log(spark, make_clustered_log())
    Pipeline(stages=[PlayerSegmentation(n_clusters=5)]).save(str(tmp_path / "recipe"))
    Pipeline.load(str(tmp_path / "recipe")).fit(log_df).save(str(tmp_path / "fitted"))
    model = PipelineModel.load(str(tmp_path / "fitted"))

    assert sorted(model.stages[0].fitted.cluster_personas) == [0, 1, 2, 3, 3]
    assert to_pandas_by_user(model.transform(log_df)).user_id.tolist() == list(
        range(400)
    )
    player_df = spark.sql("SELECT 1.0 AS total_play_hours, 1 AS games_purchased")
    assert (
        model.stages[0].predict(player_df).first().assigned_persona
        == DEFAULT_CATALOGUE[3].name
    )


def test_train_segmentation(spark, truth, tmp_path):
    players = to_pandas_by_user(
        training.train_segmentation(spark, truth.folder, tmp_path / "model")
    )
    titles = brute_force.top_titles(truth.log, 20)
    assert_trained_well(players, brute_force.features(truth.log, titles)[1])

    assert load_model(spark, tmp_path / "model").top_games == titles
    rescored = to_pandas_by_user(
        scoring.score_log(spark, Inputs(truth.folder, model=tmp_path / "model"))
    )
    assert rescored.persona_id.tolist() == players.persona_id.tolist()


def test_skewed_play_counts_keep_maximum_likelihood_lambdas(spark, tmp_path):
    plays = [(u, 2 if u % 100 < 3 else 1) for u in range(2000)]
    rows = [
        (u, f"T{(u + i) % 3}", "play", 1.0 + u % 41) for u, n in plays for i in range(n)
    ]
    fit = fit_log(make_log(spark, rows))

    matrix = to_pandas_by_user(fit.features).drop(columns="user_id").to_numpy(float)
    has_variance = matrix.std(axis=0) > 0
    # Maximum-likelihood lambda for a two-valued column where 3% of rows have the higher value.
    expected = -1 / (0.03 * np.log(3 / 2))
    assert fit.model.lambdas[3] == pytest.approx(expected, rel=1e-5) and expected < -80
    z_scores = to_pandas_by_user(with_z_scores(fit.features, fit.model))[
        fit.model.z_columns
    ].to_numpy()
    assert z_scores.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert z_scores.var(axis=0) == pytest.approx(has_variance.astype(float))

    save_model(spark, fit.model, tmp_path)
    assert load_model(spark, tmp_path) == fit.model


def test_fit_summary_and_persona_sizes(spark, awkward):
    _, matrix = brute_force.features(
        awkward.log, brute_force.top_titles(awkward.log, 20)
    )
    _, variance_ratios = brute_force.principal_axes(brute_force.standardised(matrix))
    best_cost, _ = brute_force.best_kmeans(brute_force.fitted_points(matrix), 4)

    summary = training.fit_summary(spark, awkward.folder).first()
    assert summary[:4] == (len(awkward.log), len(matrix), 26, len(variance_ratios))
    assert summary.explained_variance == pytest.approx(variance_ratios.sum())
    assert summary.cost == pytest.approx(best_cost, rel=0.02)
    assert sorted(summary.cluster_personas.split(",")) == ["0", "1", "2", "3"]
    sizes = training.fit_segmentation(spark, awkward.folder).collect()
    assert len(sizes) == 4 and sum(size.users for size in sizes) == len(matrix)


def test_retraining_preserves_vocabulary_and_deduplicates_feed(
    spark, awkward, tmp_path
):
    players = to_pandas_by_user(
        training.retrain_frozen_vocabulary(spark, awkward.folder, tmp_path)
    )
    records = [
        row[1:5]
        for row in set(brute_force.read_table_rows(awkward.folder, "activity_feed"))
    ]
    users, matrix = brute_force.features(awkward.log + records, awkward.model.top_games)

    assert players.user_id.tolist() == users
    assert (
        players.old_persona_id == brute_force.model_personas(matrix, awkward.model)
    ).all()
    assert_trained_well(players, matrix)
    assert load_model(spark, tmp_path).top_games == awkward.model.top_games


@pytest.mark.parametrize("distinct_players", [0, 1, 3])
def test_rejects_too_few_distinct_players(spark, distinct_players):
    rows = [
        (10 * i + j, "A", "play", 1.0 + i)
        for i in range(distinct_players)
        for j in (0, 1)
    ]
    with pytest.raises(ValueError, match="distinct points|nothing to train on"):
        fit_log(make_log(spark, rows))


@pytest.mark.parametrize(
    "wrong", [{"n_clusters": 3}, {"variance_target": 1}, {"n_top_games": 0}]
)
def test_rejects_invalid_training_settings(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)


def test_save_model_overwrites_existing_model(spark, awkward, tmp_path):
    smaller_model = load_model(
        spark, f"{awkward.folder}/saved_models.parquet", "previous"
    )
    for model in (awkward.model, smaller_model):
        save_model(spark, model, tmp_path)
        assert load_model(spark, tmp_path) == model


def test_publishes_registry_without_collecting_to_driver(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toArrow", "toLocalIterator"):
            patch.setattr(type(spark.range(0)), collect_method, None)
        for _ in range(2):
            training.save_and_load_models(spark, awkward.folder, tmp_path)
    for name in ("current", "previous", "a/b c*"):
        original = load_model(spark, f"{awkward.folder}/saved_models.parquet", name)
        assert load_model(spark, tmp_path, name) == original
    for name, message in (
        ("draft", "rejected"),
        ("prices", "pricing"),
        ("other", "no model"),
    ):
        with pytest.raises((UnusableModelError, FileNotFoundError), match=message):
            load_model(spark, tmp_path, name)


def test_load_model_raises_descriptive_errors(spark, awkward, tmp_path):
    registry = f"{awkward.folder}/saved_models.parquet"
    (tmp_path / "notes.txt").write_text("not a model")
    for path, name, error, message in [
        (tmp_path / "absent", "current", FileNotFoundError, "train one first"),
        (registry, "unknown", FileNotFoundError, "no model called"),
        (registry, "draft", UnusableModelError, "not fitted"),
        (registry, "prices", UnusableModelError, "kind 'pricing'"),
        (registry, "cut short", UnusableModelError, "means must have 26"),
        (registry, "flat", UnusableModelError, "above 0"),
        (tmp_path, "current", UnusableModelError, "neither"),
    ]:
        with pytest.raises(error, match=message):
            load_model(spark, path, name)
    with pytest.raises(UnusableModelError, match="finite"):
        replace(awkward.model, means=[np.nan] * 26)
