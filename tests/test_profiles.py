"""Validating and scoring pre-aggregated profiles."""

import random

from pyspark.sql import functions as F
from playstrata.operators import profiles
from playstrata.plans.scoring import score_profiles, validate_profiles
from playstrata.schema import MEASURES, TITLE_HOURS
from playstrata.sources.workspace import small_table
from tests import edge_data
from tests.helpers import assert_same_rows


def corrupted_bodies(count: int) -> list[str]:
    """Generate fuzzed request bodies by applying a few random edits to a valid body."""
    rng = random.Random(0)
    tokens = [
        *"{}[]\",:\\' \t\n-+.0e",
        "null",
        "true",
        "\\u00e9",
        "\\x",
        '"a":1',
        "\0",
        "﻿",
        "/",
    ]
    bodies = []
    for _ in range(count):
        text = edge_data.body({"Alpha": 1.5, "b": "2"}, note=["x", {"y": None}])
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [i for i, char in enumerate(text + " ") if not char.isalpha()]
            )
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randint(0, 2) :]
            )
        bodies.append(text)
    return bodies


def test_profile_persona_matches_source_player(spark, awkward):
    titles = awkward.model.top_games
    rows = [
        (
            user,
            *row[:6],
            [{"game_name": t, "hours": h} for t, h in zip(titles, row[6:])],
        )
        for user, row in zip(awkward.users, awkward.features.tolist())
    ]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    ddl = f"id bigint, {measures_ddl}, {TITLE_HOURS} {profiles.ENTRIES_TYPE}"
    profiles_df = small_table(spark, rows, ddl)
    labelled_df = profiles.label_profiles(profiles_df, awkward.model).select(
        "id", "persona_id"
    )
    assert_same_rows(
        labelled_df.collect(), zip(awkward.users, awkward.personas.tolist())
    )


def test_profile_features_accept_map_typed_hours_and_missing_columns(spark):
    map_df = spark.sql(
        f"SELECT 7 id, 2 games_purchased, map('b', 3, 'z', 9) {TITLE_HOURS}"
    )
    assert profiles.build_profile_features(map_df, ["a", "b"]).collect() == [
        (7, 0, 0, 0, 0, 2, 0, 0, 3)
    ]
    id_only_df = map_df.select("id")
    assert profiles.build_profile_features(id_only_df, ["a", "b"]).collect() == [
        (7, 0, 0, 0, 0, 0, 0, 0, 0)
    ]
