"""Test jobs on small synthetic datasets against hand-calculated results.

The models use only total play hours. The ``current`` model assigns persona 3 below 5 hours, 2 from
5 to 55 and 1 from 55 to 550. The ``previous`` model assigns persona 3 up to 15 hours.
"""

from datetime import date, datetime

import pytest

from playstrata.cli import get_jobs
from playstrata.personas import DEFAULT_CATALOGUE
from playstrata.schema import MEASURES
from tests.helpers import assert_same_rows, write_tables

MODELS = [
    (
        name,
        "segmentation",
        ["A"],
        [1] * 7,
        [0] * 7,
        [1] * 7,
        [[1] + [0] * 6],
        centres,
        [0, 1, 2, 3],
    )
    for name, centres in [
        ("current", [[1000], [100], [10], [0]]),
        ("previous", [[1000], [100], [30], [0]]),
    ]
]


def play_row(user, title, hours=1):
    return user, title, "play", str(hours)


def purchase_row(user, title):
    return user, title, "purchase", "1.0"


def feed_record(record_id, row, day, arrival_day=20):
    return (
        record_id,
        *row,
        day and datetime(2026, 3, day, 23, 59),
        datetime(2026, 3, arrival_day),
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, log, feed=(), requests=(), **options):
        folder = write_tables(
            tmp_path,
            activity_log=[(*row, "0") for row in log],
            activity_feed=feed,
            profile_requests=requests,
            saved_models=MODELS,
        )
        return get_jobs()[job_name](spark, folder, **options).collect()

    return run_job


def test_persona_history(run):
    feed = [
        feed_record(1, play_row(1, "A", 2), 2),
        feed_record(1, play_row(1, "A", 2), 2),
        feed_record(2, play_row(1, "B", 4), 3),
        feed_record(3, play_row(1, "A", 100), 4),
        feed_record(4, play_row(1, "A", -100), 4),
        feed_record(5, play_row(1, None, -6), None, arrival_day=9),
        feed_record(6, purchase_row(2, "B"), 2),
        feed_record(7, play_row(2, "B", 60), 5),
    ]
    actual = run(
        "persona_history",
        [play_row(1, "A", 2), purchase_row(2, "A"), play_row(3, "A", 600)],
        feed,
    )
    expected = [
        (1, 1, 3, None, date(2026, 3, 3)),
        (1, 2, 2, date(2026, 3, 3), date(2026, 3, 9)),
        (1, 3, 3, date(2026, 3, 9), None),
        (2, 1, 1, date(2026, 3, 5), None),
        (3, 1, 0, None, None),
    ]
    assert_same_rows(actual, expected)


EDITIONS = [
    *[play_row(1, "Saga 2020"), play_row(1, "Saga 2020"), play_row(1, "Saga 2021", 0)],
    *[play_row(2, "Saga 2020"), play_row(2, "Saga 2022"), purchase_row(2, "Saga 2021")],
    *[play_row(3, "Saga 2021", 30), purchase_row(3, "Saga 2023")],
    *[
        play_row(4, "Saga 2029 "),
        play_row(4, "Pocket Saga 2020"),
        play_row(None, "Saga 2021"),
    ],
]


def test_titles_played_together(run):
    users_by_title = {
        "A": [1, 2, 3, 4, 5],
        "B": [1, 2, 3],
        "C": [3, 4, 5, 6],
        "D": [1, 2, 2, None],
    }
    log = [
        play_row(user, title, 0)
        for title, users in users_by_title.items()
        for user in users
    ]
    expected = [("A", 1, "B", 3, 0.6), ("A", 2, "C", 3, 0.5)]
    expected += [("B", 1, "A", 3, 0.6), ("C", 1, "A", 3, 0.5)]
    assert_same_rows(
        run("titles_played_together", [*log, purchase_row(3, "D")]), expected
    )


def test_persona_top_games(run):
    hours = {
        "A": [0, 1, 2, 9],
        "B": [3, 3, 1],
        "C": [1.5, 1.5, 1.5],
        "Rare": [9, 9],
        None: [4] * 3,
    }
    log = [
        play_row(1, title, value) for title, values in hours.items() for value in values
    ]
    log += [play_row(None, "Rare", 9), play_row(2, "Rare")]
    actual = run("persona_top_games", log, top=2, min_plays=3)
    persona_name = DEFAULT_CATALOGUE[2].name
    assert_same_rows(
        actual, [(2, 1, persona_name, "B", 3.0, 3), (2, 2, persona_name, "A", 1.5, 4)]
    )
