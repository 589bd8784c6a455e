"""Test that streaming results are independent of arrival order, batching, restarts and crashes."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from playstrata import Inputs, UnusableModelError, load_model
from playstrata.cli import get_jobs
from playstrata.definitions import get_job_sql
from playstrata.functions.times import week_start
from playstrata.schema import PREDICTION_COLUMNS
from playstrata.streaming import centroids, feed, requests
from playstrata.streaming.pace import TriggerSettings
from playstrata.streaming.retraining import DriftPolicy, retrain_on_drift
from tests import brute_force, edge_data
from tests.helpers import (
    assert_same_table,
    counting_rows_read,
    crash_before_commit,
    run_sql,
    write_rows,
)

SOURCES = {
    "score_request_stream": "profile_requests",
    "answer_requests_once": "profile_requests",
    "stream_latest_prediction": "profile_requests",
    "stream_request_traffic": "profile_requests",
    "stream_append_feed": "activity_feed",
    "stream_daily_top_games": "activity_feed",
    "stream_player_personas": "activity_feed",
}
ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


class Inbox:
    """A streaming source directory that receives a table's rows one file at a time."""

    def __init__(self, tmp_path, folder: str, table: str):
        self.table = table
        self.path = tmp_path / "inbox"
        self.output = tmp_path / "output"
        self.rows = brute_force.read_table_rows(folder, table)
        random.Random(0).shuffle(self.rows)
        self.path.mkdir()
        self.inputs = Inputs(folder, feed=self.path, requests=self.path)

    def deliver(self, rows) -> None:
        write_rows(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", self.table, rows
        )


def crash_after_batch(patch) -> None:
    """Fail a micro-batch after its writes complete but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("the writer died")

        return original_foreach_batch(writer, process_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", SOURCES)
def test_recovers_with_out_of_order_input(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    job = get_jobs()[name]
    inbox = Inbox(tmp_path, awkward_data, SOURCES[name])
    inbox.deliver(inbox.rows[0::3])
    job(spark, inbox.inputs, inbox.output)

    inbox.deliver(inbox.rows[1::3])
    crashes = {
        "score_request_stream": [],
        "answer_requests_once": [crash_after_batch],
        "stream_append_feed": [crash_after_batch],
    }
    for crash in crashes.get(name, [crash_before_commit, crash_after_batch]):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died"
        ):
            crash(patch)
            job(spark, inbox.inputs, inbox.output)

    inbox.deliver(inbox.rows[2::3])
    result_df = job(spark, inbox.inputs, inbox.output, ONE_FILE_PER_BATCH)
    assert_same_table(result_df, run_sql(awkward_data, get_job_sql(name)))


@pytest.mark.parametrize(
    "name", sorted({*SOURCES, "retrain_on_drift"} - {"stream_append_feed"})
)
def test_unusable_model_fails_before_stream_starts(spark, awkward_data, tmp_path, name):
    with pytest.raises(UnusableModelError):
        get_jobs()[name](
            spark, Inputs(awkward_data, model_name="draft"), tmp_path / "output"
        )
    assert not (tmp_path / "output").exists()


def test_writes_predictions_and_validation_errors_as_json_lines(
    spark, awkward_data, tmp_path
):
    inbox = Inbox(tmp_path, awkward_data, "profile_requests")
    assert requests.score_request_stream(spark, inbox.inputs, inbox.output).isEmpty()
    bodies = [edge_data.body(), edge_data.body(games_purchased=1.5)]
    inbox.deliver(
        (i, None, None, edge_data.START, body) for i, body in enumerate(bodies)
    )
    requests.score_request_stream(spark, inbox.inputs, inbox.output)

    prediction, rejection = (
        json.loads(
            next(inbox.output.glob(f"answers/is_valid={is_valid}/*.json")).read_text()
        )
        for is_valid in ("true", "false")
    )
    assert list(prediction) == ["request_id", *PREDICTION_COLUMNS]
    assert rejection == {
        "request_id": 1,
        "errors": "games_purchased",
        "body": bodies[1],
    }


def test_model_change_preserves_existing_responses(spark, awkward_data, tmp_path):
    inbox = Inbox(tmp_path, awkward_data, "profile_requests")
    inbox.deliver(inbox.rows[:100])
    previous_model_inputs = replace(inbox.inputs, model_name="previous")
    before = requests.answer_requests_once(
        spark, previous_model_inputs, inbox.output
    ).collect()
    inbox.deliver(inbox.rows)
    after = requests.answer_requests_once(spark, inbox.inputs, inbox.output).collect()

    assert sorted(row.request_id for row in after) == sorted(
        {row[0] for row in inbox.rows}
    )
    assert {row for row in after if row.model_name != "current"} == set(before)


def test_persona_stream_small_batch_does_not_rescan_log(spark, awkward_data, tmp_path):
    inbox = Inbox(tmp_path, awkward_data, "activity_feed")
    feed.stream_player_personas(spark, inbox.inputs, inbox.output)
    inbox.deliver(inbox.rows[:20])
    with counting_rows_read(spark, tmp_path / "events") as rows_read:
        feed.stream_player_personas(spark, inbox.inputs, inbox.output)
    # Allow for the new records, plus the model registry and stored title list read on each start.
    assert 0 < rows_read() <= 20 + len(edge_data.model_rows()) + 20


def test_log_purchases_do_not_add_state_store_rows(spark, awkward_data, tmp_path):
    log = [
        (user, f"Title {n}", "purchase", "1.0", "0")
        for user in range(10)
        for n in range(50)
    ]
    inbox = Inbox(tmp_path, awkward_data, "activity_feed")
    inputs = replace(
        inbox.inputs, log=write_rows(tmp_path / "log.parquet", "activity_log", log)
    )
    records = [
        ("Title 0", "purchase"),
        ("New", "purchase"),
        ("New", "purchase"),
        ("New", "play"),
    ]
    inbox.deliver(
        (i, 3, *record, "2", None, edge_data.START) for i, record in enumerate(records)
    )

    [player] = feed.stream_player_personas(spark, inputs, inbox.output).collect()

    assert player[:4] == (3, 2.0, 1, 51)
    reader = spark.read.format("statestore").option(
        "path", str(inbox.output / "checkpoint")
    )
    assert sorted(reader.option("operatorId", n).load().count() for n in range(2)) == [
        3,
        10,
    ]


def test_appended_records_are_partitioned_by_log_date(spark, awkward_data, tmp_path):
    appended_df = feed.stream_append_feed(spark, awkward_data, tmp_path)
    partitions = {path.name for path in (tmp_path / "log").glob("log_date=*")}
    assert partitions == {f"log_date={row.log_date}" for row in appended_df.collect()}
    assert spark.read.parquet(f"{tmp_path}/log").count() == appended_df.count()


@pytest.mark.parametrize(
    "name, day",
    [
        ("stream_append_feed", "log_date"),
        ("stream_daily_top_games", "log_date"),
        ("stream_request_traffic", "request_date"),
    ],
)
def test_extreme_timestamps_map_to_dates(
    spark, awkward_data, tmp_path, monkeypatch, name, day
):
    # Synthetic bad timestamps, in microseconds. The first is milliseconds misread as seconds.
    dates_by_timestamp = {
        1_772_496_000_000 * 10**6: "+58138-03-01",
        2**63 - 1: "+294247-01-10",
        -(10**17): "-1199-02-15",
        0: "1970-01-01",
    }
    inbox = Inbox(tmp_path, awkward_data, SOURCES[name])
    rows = [
        (
            (i, 1, "Alpha", "play", "2", timestamp, edge_data.START)
            if day == "log_date"
            else (i, 1, timestamp, edge_data.START, edge_data.body())
        )
        for i, timestamp in enumerate(dates_by_timestamp)
    ]
    inbox.deliver(rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        crash_after_batch(patch)
        get_jobs()[name](spark, inbox.inputs, inbox.output)
    inbox.deliver(rows)

    result_df = get_jobs()[name](spark, inbox.inputs, inbox.output)
    count_expr = next(
        (col for col in ("plays", "requests") if col in result_df.columns), "1"
    )
    actual = result_df.selectExpr(f"string({day})", count_expr).collect()
    assert sorted(actual) == sorted(
        (date_str, 1) for date_str in dates_by_timestamp.values()
    )


def adapted_centroids(truth) -> np.ndarray:
    """Return expected (cluster, component, coordinate, weight) rows after all weekly updates."""
    model, arrivals = truth.model, []
    for *_, received_at, body in set(
        brute_force.read_table_rows(truth.folder, "profile_requests")
    ):
        errors, measures, hours = brute_force.validate_body(body)
        if not errors:
            row = measures + [hours.get(title, 0.0) for title in model.top_games]
            arrivals.append((week_start(received_at.date()), row))

    centres = np.array(model.centroids)
    weights = np.bincount(
        brute_force.nearest_centroids(truth.points, centres), minlength=4
    )
    for _, week in groupby(sorted(arrivals), key=lambda arrival: arrival[0]):
        points = brute_force.model_points(
            np.array([row for _, row in week], dtype=float), model
        )
        labels = brute_force.nearest_centroids(points, centres)
        for cluster in np.unique(labels):
            total = weights[cluster] * centres[cluster] + points[labels == cluster].sum(
                axis=0
            )
            weights[cluster] += (labels == cluster).sum()
            centres[cluster] = total / weights[cluster]
    return np.array(
        [(*idx, value, weights[idx[0]]) for idx, value in np.ndenumerate(centres)]
    )


def test_adapted_centroids_match_reference(spark, sample_data):
    rows = sorted(centroids.stream_adapt_centroids(spark, sample_data).collect())
    assert np.array(rows) == pytest.approx(
        adapted_centroids(brute_force.GroundTruth(sample_data))
    )


def test_centroids_are_independent_of_batching_and_replay(
    spark, awkward, tmp_path, monkeypatch
):
    inbox = Inbox(tmp_path, awkward.folder, "profile_requests")
    inbox.deliver(inbox.rows[0::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        crash_after_batch(patch)
        centroids.stream_adapt_centroids(spark, inbox.inputs, inbox.output)
    inbox.deliver(inbox.rows[1::2])
    rows = sorted(
        centroids.stream_adapt_centroids(spark, inbox.inputs, inbox.output).collect()
    )
    assert np.array(rows) == pytest.approx(adapted_centroids(awkward))


def write_drifting_feed(inbox: Inbox) -> None:
    """Write a three-week feed in which three new player cohorts cause drift in the second week."""
    weeks = [edge_data.START + timedelta(weeks=week) for week in range(3)]
    plays = [(1, "Alpha", 1, weeks[0]), (2, "Alpha", 1, weeks[2])] + [
        (
            1000 + user,
            f"Hit {user % 3}.{title}",
            30 * 4 ** (user % 3) + user % 11,
            weeks[1],
        )
        for user in range(600)
        for title in range(6)
    ]
    inbox.deliver(
        (i, u, t, "play", str(h), ts, ts) for i, (u, t, h, ts) in enumerate(plays)
    )


def test_drift_retrains_once_and_promotes_better_model(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path, awkward.folder, "activity_feed")
    write_drifting_feed(inbox)
    checks = sorted(retrain_on_drift(spark, inbox.inputs, inbox.output).collect())

    assert [(c.retrained, c.promoted) for c in checks] == [(0, 0), (1, 1), (0, 0)]
    assert checks[1].challenger_score > checks[1].serving_score
    serving_model = load_model(spark, inbox.output / "serving")
    assert "Hit 2.0" in serving_model.top_games

    # The z-scores have zero mean only if the model was fitted on every player.
    feed_at_check_df = spark.read.parquet(str(inbox.path)).filter(
        "received_at < '2026-03-16'"
    )
    records = [row[1:5] for row in feed_at_check_df.collect()]
    _, matrix = brute_force.features(awkward.log + records, serving_model.top_games)
    assert brute_force.z_scores(matrix, serving_model).mean(axis=0) == pytest.approx(
        0, abs=1e-9
    )

    write_drifting_feed(inbox)
    assert (
        sorted(retrain_on_drift(spark, inbox.inputs, inbox.output).collect()) == checks
    )


def test_check_without_drift_does_not_read_log(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path, awkward.folder, "activity_feed")
    without_log = replace(inbox.inputs, log=tmp_path / "absent")
    for week, inputs in enumerate([inbox.inputs, without_log]):
        timestamp = edge_data.START + timedelta(weeks=week)
        inbox.deliver(
            [(week, 10**6 + week, "Alpha", "play", "1", timestamp, timestamp)]
        )
        checks = sorted(retrain_on_drift(spark, inputs, inbox.output).collect())
    actual = [(c.records, c.players - len(awkward.users), c.retrained) for c in checks]
    assert actual == [(1, 1, False), (2, 2, False)]


def test_multi_week_batch_shares_scans_of_inactive_players(spark, awkward, tmp_path):
    log = [(user, "Alpha", "play", str(user % 9), "0") for user in range(20_000)]
    inbox = Inbox(tmp_path, awkward.folder, "activity_feed")
    inputs = replace(
        inbox.inputs, log=write_rows(tmp_path / "log.parquet", "activity_log", log)
    )
    records = [
        (7, "Alpha", "play", "50"),
        (-1, "Alpha", "play", "3"),
        (7, "Hit", "purchase", "1"),
    ]
    weeks = [edge_data.START + timedelta(weeks=week) for week in range(3)]
    inbox.deliver((i, *record, None, weeks[i]) for i, record in enumerate(records))
    lenient_policy = DriftPolicy(max_mean_shift=np.inf, max_new_title_share=1.0)
    with counting_rows_read(spark, tmp_path / "events") as rows_read:
        checks = sorted(
            retrain_on_drift(spark, inputs, inbox.output, lenient_policy).collect()
        )

    # Expect three scans of the log and two of the store, regardless of the number of weeks.
    assert rows_read() < 6 * len(log)
    assert [check.players for check in checks] == [20_000, 20_001, 20_001]
    for n, check in enumerate(checks, 1):
        rows = [row[:4] for row in log] + records[:n]
        _, matrix = brute_force.features(rows, awkward.model.top_games)
        means = brute_force.z_scores(matrix, awkward.model).mean(axis=0)
        assert check.mean_shift == pytest.approx(np.abs(means).max(), rel=1e-9)


def test_retraining_on_preaggregated_titles_does_not_read_log(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path, awkward.folder, "activity_feed")
    without_log = replace(inbox.inputs, log=tmp_path / "absent")
    for week, (inputs, tolerance) in enumerate(
        [(inbox.inputs, np.inf), (without_log, 0.0)]
    ):
        timestamp = edge_data.START + timedelta(weeks=week)
        inbox.deliver(
            [(week, 10**6 + week, "Alpha", "play", "1", timestamp, timestamp)]
        )
        policy = DriftPolicy(
            max_mean_shift=tolerance, max_new_title_share=1.0, min_gain=1.0
        )
        checks = sorted(retrain_on_drift(spark, inputs, inbox.output, policy).collect())
    assert [check.retrained for check in checks] == [False, True]


def test_challenger_below_min_gain_is_not_promoted(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path, awkward.folder, "activity_feed")
    write_drifting_feed(inbox)
    strict_policy = DriftPolicy(min_gain=1.0)
    checks = sorted(
        retrain_on_drift(spark, inbox.inputs, inbox.output, strict_policy).collect()
    )

    assert [(c.retrained, c.promoted) for c in checks] == [(0, 0), (1, 0), (0, 0)]
    assert load_model(spark, inbox.output / "serving") == awkward.model
