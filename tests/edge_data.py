"""Small synthetic input tables covering edge cases."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from playstrata.schema import MEASURES, TITLE_HOURS
from tests import brute_force
from tests.helpers import write_tables

SERIES = "Quillball Steward"
TITLES = [
    "Alpha",
    f"{SERIES} 2023",
    "B.E.T.A.",
    'Delta, "Gold"',
    f"{SERIES} 2024",
    "ALPHA",
    "Back\\slash `tick`",
    f"{SERIES} 2021",
    "Café",
    "Café",
    "\U0001f3ae Pad",
    "Ａ Wide",
    "None",
    "{braces}",
    "It's",
    f"{SERIES} 2022 ",
    f"Pocket {SERIES}",
    f"{SERIES.upper()} 2023",
    f"{SERIES} 2024\n",
    "Alpha ",
    "Long " * 300,
    "",
    *[f"Filler {number}" for number in range(12)],
]
INVALID_VALUES = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "2d",
    "1f",
    "0x10",
    "1,5",
    "\t3",
    "4\n",
    "٣",
]
EDGE_CASE_NUMERALS = [" 3.5 ", "+4", ".5", "5.", "1e2", "-0.25", "-0", "0"]
INVALID_BEHAVIORS = [None, "Play", "play ", "PURCHASE", "refund"]
SHARED_ACCOUNT = 2**62
START = datetime(2026, 3, 6)


def log_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for user in range(-3, 157):
        library_size, max_hours = [(18, 300), (12, 12), (2, 900), (1, 3)][user % 4]
        for title in _sample_titles(rng, rng.randint(1, library_size + 1)):
            rows.append((user, title, "purchase", "1.0", "0"))
            if rng.random() < 0.8:
                rows.append(
                    (user, title, "play", str(rng.randint(0, max_hours * 4) / 4), "0")
                )
    rows += [
        (*_edge_case_row(rng, rng.choice([None, *range(170)])), None)
        for _ in range(250)
    ]
    rows += [(*_edge_case_row(rng, SHARED_ACCOUNT), "0") for _ in range(len(rows) // 2)]
    rows += rng.sample(rows, 60)
    rows += [(user, "Alpha", "play", "1.0", "0") for user in range(200, 212)]
    return rows + [
        (300, None, "play", "8", "0"),
        (301, "Filler 1", "play", "-1.5", "0"),
        (302, "Filler 1", "play", "junk", "0"),
        (303, "Never played", "purchase", "1.0", "0"),
        (304, "Alpha", "refund", "1.0", "0"),
        (None, f"{SERIES} 2025", "purchase", "1.0", "0"),
        (1, f"{SERIES} 2030", "refund", "1.0", "0"),
        (0, f"{SERIES} 2025", "purchase", "1.0", "0"),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]


def csv_lines() -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        row for row in log_rows() if "\n" not in f"{row[1]}{row[3]}"
    )
    return buffer.getvalue().split("\r\n") + [
        "user_id,game_name,behavior,value,extra",
        "guest,Alpha,play,1,0",
        " 7,Alpha,play,1,0",
        "7.0,Alpha,play,1,0",
        "9223372036854775808,Alpha,play,1,0",
        "-9223372036854775808,Alpha,play,1,0",
        '"7","","play","",""',
        '7,"""",play,1,0',
        '7, Alpha ,play,1,"0',
        '7,"cut sho',
        "7,Alpha,play,1",
        "7,Alpha,play,1,0,0",
        ",,,,",
        " ",
    ]


def feed_rows() -> list[tuple]:
    rng = random.Random(2)
    users = [
        None,
        SHARED_ACCOUNT,
        SHARED_ACCOUNT,
        303,
        304,
        *range(0, 40),
        *range(400, 410),
    ]
    rows = [
        (i, *_edge_case_row(rng, rng.choice(users)), *_sample_timestamps(rng))
        for i in range(400)
    ]
    return rows + rng.sample(rows, 40) + [rows[0]] * 100


def body(hours: object = None, **overrides: object) -> str:
    """Build a JSON request body from valid defaults, with ``overrides`` applied."""
    payload = dict(zip(MEASURES, [45.0, 15.0, 30.0, 3, 4, 0.75])) | overrides
    return json.dumps(payload if hours is None else payload | {TITLE_HOURS: hours})


def edge_case_bodies() -> list[str | None]:
    valid = body()
    unclosed = valid[:-1]
    return [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            f"[{valid}]",
            unclosed,
            unclosed + ",}",
        ],
        *[
            valid + suffix
            for suffix in ("x", ",", "]}", "," + valid, valid, " \r\n\t", "/**/")
        ],
        valid.replace('"', "'"),
        valid.replace("total_play", "Total_Play"),
        valid.replace("total_play", "\\u0074otal_play"),
        *[
            valid.replace("45.0", literal)
            for literal in ("NaN", "Infinity", "045", "+4", "1e400", "-0.0")
        ],
        *[
            body(max_play_hours=value)
            for value in (None, True, -1, "NaN", "3d", " 2.5 ", [1], {})
        ],
        *[
            body(games_purchased=value)
            for value in (3.0, "3", "3e2", 3.5, -1, 2**63 - 1, 2**63)
        ],
        body(total_play_hours=-1, unique_games_played=0.5, game_specific_hours=None),
        *[
            body(hours)
            for hours in ({}, [], "{}", 5, {"Alpha": None}, {"x": "lots"}, {"x": {}})
        ],
        body(
            {"Alpha": "12.5", "Café": 3, "{braces}": 2, "\U0001f3ae Pad": -0.25, "": 1}
        ),
        body(
            client={"max_play_hours": -1, "tags": ["a", {"b": None}]}, note="{not json"
        ),
        unclosed + ', "max_play_hours": -1}',
        '{"max_play_hours": -1, ' + valid[1:],
        unclosed + f', "{TITLE_HOURS}": {{"Alpha": null, "Alpha": 900}}}}',
        unclosed + f', "{TITLE_HOURS}": {{"Alpha": 900, "Alpha": null}}}}',
        unclosed + f', "{TITLE_HOURS}": {{}}, "{TITLE_HOURS}": "\\u007b}}"}}',
    ]


def request_rows() -> list[tuple]:
    rng = random.Random(3)
    _, matrix = brute_force.features(log_rows(), TITLES)
    player_bodies = [
        body({t: h for t, h in zip(TITLES, row[6:]) if h}, **dict(zip(MEASURES, row)))
        for row in matrix.tolist()
    ]
    rows = [
        (i, rng.choice([None, *range(25)]), *_sample_timestamps(rng), text)
        for i, text in enumerate(player_bodies + edge_case_bodies())
    ]
    rows += [
        (1000 + i, 99, START, START + timedelta(hours=1), player_bodies[i])
        for i in range(3)
    ]
    return rows + rng.sample(rows, 20)


def profile_rows() -> list[tuple]:
    rng = random.Random(4)
    users, matrix = brute_force.features(log_rows(), TITLES)
    rows = []
    for i, (user, row) in enumerate(zip(users, matrix.tolist())):
        measures = [*row[:3], int(row[3]), int(row[4]), row[5]]
        entries = [(title, hours) for title, hours in zip(TITLES, row[6:]) if hours]
        if i % 3 == 0:
            measures[rng.choice([0, 1, 2, 5])] = rng.choice(
                [None, math.nan, math.inf, -2.0]
            )
            entries += [
                ("Alpha", rng.choice([None, math.nan, -math.inf, 7.0])),
                (None, 1.0),
                None,
            ]
        rows.append((i, rng.choice([user, user, 0, None, 999]), *measures, entries))
    return rows + [(-1, *[None] * 8), (-2, 0, *[None] * 6, [])]


def model_rows() -> list[tuple]:
    log = log_rows()
    titles = brute_force.top_titles(log, 22)
    current = _fit_model(log, [*titles[:17], *titles[20:], "Retired"])
    previous = _fit_model(log, titles[15::-1])
    return [
        ("current", "segmentation", *current.values()),
        ("previous", "segmentation", *previous.values()),
        ("a/b c*", "segmentation", *previous.values()),
        ("draft", "segmentation", *[[]] * 7),
        ("prices", "pricing", *current.values()),
        ("cut short", "segmentation", *(current | {"means": [0.0]}).values()),
        ("flat", "segmentation", *(current | {"scales": [0.0] * 26}).values()),
        ("ragged", "segmentation", *(current | {"centroids": [[0.0]] * 4}).values()),
    ]


def write_all(folder: Path, **overrides: list[tuple]) -> str:
    tables = {
        "activity_log": log_rows(),
        "log_lines": [
            (i, f"part {i % 3}.csv", line) for i, line in enumerate(csv_lines())
        ],
        "activity_feed": feed_rows(),
        "profile_requests": request_rows(),
        "player_profiles": profile_rows(),
        "saved_models": model_rows(),
        "personas": [
            (code, f"Persona {code}", f"Do it, {code}'s way.") for code in range(4)
        ],
        "franchises": [
            ("series", SERIES),
            ("annual", f"^{SERIES} [0-9]"),
            ("greek", "^Alpha|B\\.E\\.T\\.A\\."),
            ("nothing", "No such title"),
        ],
    }
    return write_tables(folder, **tables | overrides)


def _sample_titles(rng: random.Random, count: int) -> list[str]:
    return rng.choices(TITLES, [1 / (rank + 2) for rank in range(len(TITLES))], k=count)


def _edge_case_row(rng: random.Random, user: int | None) -> tuple:
    return (
        user,
        rng.choice([None, *_sample_titles(rng, 9)]),
        rng.choice(["play"] * 12 + ["purchase"] * 8 + INVALID_BEHAVIORS),
        rng.choice(
            [*INVALID_VALUES, *EDGE_CASE_NUMERALS, *[str(rng.randint(1, 400) / 4)] * 20]
        ),
    )


def _sample_timestamps(rng: random.Random) -> tuple[datetime | None, datetime]:
    """Return a random event time (possibly None) and arrival time."""
    received_at = START + timedelta(minutes=30 * rng.randrange(48 * 12))
    delay = rng.choice([None, 0, 0, 60, 61, 9000, -1500])
    return (
        None if delay is None else received_at - timedelta(minutes=delay)
    ), received_at


def _fit_model(log: list[tuple], titles: list[str]) -> dict[str, list]:
    _, matrix = brute_force.features(log, titles)
    lambdas = (
        [0.0, -0.25, 0.0005, -0.5, 0.25, -1.0] + [-0.5] * (len(titles) - 1) + [2.0]
    )
    transformed = brute_force.transform(matrix, lambdas)
    z = brute_force.standardised(transformed, correct_skew=False)
    components, _ = brute_force.principal_axes(z)
    _, centroids = brute_force.best_kmeans(z @ components.T, 4)
    cluster_personas = brute_force.personas(
        matrix, brute_force.nearest_centroids(z @ components.T, centroids)
    )
    return {
        "top_games": titles,
        "lambdas": lambdas,
        "means": transformed.mean(axis=0).tolist(),
        "scales": brute_force.scales(transformed).tolist(),
        "components": components.tolist(),
        "centroids": centroids.tolist(),
        "cluster_personas": list(cluster_personas.values()),
    }
