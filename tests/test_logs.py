"""Reading CSV and Parquet logs, checked against hand-computed results."""

import csv
import io
import random

import pytest

from playstrata import Inputs
from playstrata.operators import features
from playstrata.operators.log import parse_log
from playstrata.plans.features import user_features
from playstrata.plans.logs import ingest_log_csv, log_quality_report, read_log_csv
from playstrata.sources.logs import read_log
from tests.helpers import assert_same_rows, write_rows

SMALL_LOG = '''\
1,Alpha,purchase,1.0,0
1,Alpha,play,10.0,0
1,Alpha,play,5.0,0
1,Saga 2014,purchase,1.0,0
1,Saga 2014,play,30.0,0
1,B.E.T.A.,purchase,1.0,0
1,B.E.T.A.,purchase,1.0,0
1,Gamma,purchase,1.0,0
2,Alpha,play,4.0,0
2,ALPHA,play,2.0,0
3,Alpha,purchase,1.0,0
4,"Delta, ""Gold""",purchase,1.0,0
4,"Delta, ""Gold""",play,abc,0
4,B.E.T.A.,play,19.0,0
5,Saga 2014,purchase,1.0,0
5,Saga 2015,purchase,1.0,0
5,Saga 2014,play,100.0,0
5,Saga 2015,play,200.0,0
5,,play,60.0,0
6,Alpha,Play,9.0,0
,Gamma,play,1.0,0
'''


@pytest.fixture
def csv_path(tmp_path) -> str:
    path = tmp_path / "log.csv"
    path.write_text(SMALL_LOG)
    return str(path)


def test_titles_are_ranked_by_hours_then_by_name(spark, csv_path):
    assert [
        tuple(row) for row in features.top_games(read_log(spark, csv_path)).collect()
    ] == [
        (1, "Saga 2015", 200),
        (2, "Saga 2014", 130),
        (3, "Alpha", 19),
        (4, "B.E.T.A.", 19),
        (5, "ALPHA", 2),
        (6, "Gamma", 1),
        (7, 'Delta, "Gold"', 0),
    ]


def test_user_features_count_play_rows_and_distinct_purchased_titles(
    spark, csv_path, tmp_path
):
    features_df = user_features(
        spark, Inputs(log=csv_path), tmp_path / "out", n_top_games=3
    )
    assert sorted(features_df.collect()) == [
        (1, 45, 15, 30, 3, 4, 0.75, 0, 30, 15),
        (2, 6, 3, 4, 2, 0, 2.0, 0, 0, 4),
        (4, 19, 9.5, 19, 2, 1, 2.0, 0, 0, 0),
        (5, 360, 120, 200, 3, 2, 1.5, 200, 100, 0),
    ]
    titles_df = spark.read.parquet(str(tmp_path / "out" / "titles"))
    assert features.titles_by_rank(titles_df) == ["Saga 2015", "Saga 2014", "Alpha"]


def test_unused_game_columns_are_zero_filled(spark, csv_path):
    features_df = user_features(spark, Inputs(log=csv_path))
    assert len(features_df.columns) == 27
    assert features_df.select("game_07", "game_19").distinct().collect() == [(0.0, 0.0)]


def test_quality_report_for_csv_log(spark, csv_path):
    assert sorted(log_quality_report(spark, Inputs(log=csv_path)).collect()) == [
        ("other", 1, 0, 0, 0, 0, 0),
        ("play", 11, 1, 1, 1, 0, 0),
        ("purchase", 9, 0, 0, 0, 0, 1),
    ]


def test_job_leaves_session_config_unchanged(spark, csv_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert user_features(session, Inputs(log=csv_path)).count() == 4
    assert session.conf.getAll == original_conf


def test_ingest_loads_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    # The second file's lines are corrupted on purpose for this test.
    malformed_lines = [
        "user,title,kind,value,x",
        '7,"cut',
        "7,Alpha,play,1",
        "7,a,play,1,07,a,play,1,0",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(SMALL_LOG)
    (tmp_path / "in" / "b 1+.csv").write_text(
        "\r\n".join([*malformed_lines, "", "7,NA,play,2,0"])
    )

    log_df = ingest_log_csv(spark, Inputs(csv=tmp_path / "in"), tmp_path / "out")

    assert dict(log_df.groupBy("file_name").count().collect()) == {
        "a.csv": 21,
        "b 1+.csv": 1,
    }
    lines_dir = tmp_path / "out" / "lines"
    quarantine_df = spark.read.parquet(f"{lines_dir}/table=quarantine").select(
        "file_name", "line_text"
    )
    assert_same_rows(
        quarantine_df.collect(), [("b 1+.csv", line) for line in malformed_lines]
    )
    plays_df = spark.read.parquet(f"{lines_dir}/table=log/row_class=play")
    assert plays_df.groupBy("behavior").count().collect() == [("play", 12)]
    ingested_df = read_log(spark, f"{lines_dir}/table=log")
    assert_same_rows(
        ingested_df.collect(), read_log(spark, str(tmp_path / "in")).collect()
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_arbitrary_titles_round_trip_through_csv(spark, tmp_path, quoting):
    rng = random.Random(0)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "\U0001f3ae",
        "\0",
        " ",
    ]
    titles = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)]
    titles.append('long, "very" ' * 20_000)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        (i, t, t, 2, t) for i, t in enumerate(titles)
    )
    (tmp_path / "log.csv").write_text(buffer.getvalue(), newline="")

    log_df = read_log_csv(spark, Inputs(csv=tmp_path / "log.csv"))
    assert_same_rows(
        log_df.collect(), [(i, t or None, t or None, 2.0) for i, t in enumerate(titles)]
    )


def test_null_like_strings_are_preserved_unless_in_na_values(spark, tmp_path):
    (tmp_path / "log.csv").write_text("1,None,play,1,0\n2,NA,play,1,0\n")
    inputs = Inputs(csv=tmp_path / "log.csv")
    assert {row.game_name for row in read_log_csv(spark, inputs).collect()} == {
        "None",
        "NA",
    }
    with_nulls_df = read_log_csv(spark, inputs, na_values=["NA"])
    assert {row.game_name for row in with_nulls_df.collect()} == {"None", None}


def test_parquet_is_recognised_by_content(spark, tmp_path):
    (tmp_path / "_notes").mkdir()
    (tmp_path / "_notes" / "0").write_text("not data")
    write_rows(tmp_path / "part-0", "activity_log", [(1, "Alpha", "play", "2", "0")])
    assert read_log(spark, str(tmp_path)).collect() == [(1, "Alpha", "play", 2.0)]


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_log_csv(spark, Inputs(csv=tmp_path / "*.csv"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_parse_log_reads_by_position_and_requires_five_columns(spark):
    raw_df = spark.sql(
        "SELECT 'ann' AS a, 'Alpha' AS b, 'play' AS c, 2.5D AS d, 0 AS e"
    )
    assert parse_log(raw_df).collect() == [("ann", "Alpha", "play", 2.5)]
    with pytest.raises(ValueError, match="five columns"):
        parse_log(raw_df.drop("e"))
