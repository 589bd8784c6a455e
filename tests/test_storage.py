"""Stored state stays consistent after batch replays and partial write failures."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from playstrata.plans.scoring import score_profiles
from playstrata.schema import RECORD_SCHEMA
from playstrata.sources import versions, workspace
from playstrata.sources.feature_store import FeatureStore
from playstrata.sources.landing import LandingTable
from playstrata.sources.versions import KeyedTable
from playstrata.sources.workspace import small_table
from tests.helpers import counting_rows_read, crash_before_commit

COUNTS_SCHEMA = "key string, n bigint"


def test_upserts_replace_rows_skip_replays_and_get_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    assert table.read().collect() == []
    for version in (0, 1, 1, 2, 3, 0, 4):
        batch_df = small_table(
            spark, [("always", 1), (f"only {version}", 10)], COUNTS_SCHEMA
        )
        table.add(batch_df, version, within=lit(True))
    assert dict(table.read().collect()) == {"always": 5} | {
        f"only {v}": 10 for v in range(5)
    }
    assert [version.number for version in table.folder.live_versions()] == [3, 4]


def test_small_changes_are_merged_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "0L AS n"))
    for version in range(1, 5):
        table.upsert(
            small_table(spark, [("0", version), (str(version), 9)], COUNTS_SCHEMA)
        )
    assert [version[:2] for version in table.folder.live_versions()] == [
        (0, versions.FULL),
        (3, versions.MERGED),
        (4, versions.CHANGES),
    ]
    assert dict(table.read().filter("n > 0").collect()) == {"0": 4} | dict.fromkeys(
        "1234", 9
    )
    assert table.read().count() == 50_000


def test_small_merge_avoids_full_feature_store_scan(spark, tmp_path):
    log_df = spark.range(400_000).selectExpr(
        "id div 4 AS user_id",
        "string(id % 4) AS game_name",
        "if(id % 4 = 0, 'play', 'purchase') AS behavior",
        "1D AS hours",
    )
    store = FeatureStore(spark, str(tmp_path / "store"), ["0"])
    store.create(log_df)
    day = date(2026, 3, 2)
    records = [
        (n, 997 * n, "0", ("play", "purchase")[n % 2], 2.0, day, day)
        for n in range(100)
    ]
    with counting_rows_read(spark, tmp_path / "events") as rows_read:
        store.merge_records(small_table(spark, records, RECORD_SCHEMA))
    assert 0 < rows_read() < 40_000
    totals_df = store.read().agg(F.sum("game_00"), F.sum("games_purchased"))
    assert totals_df.first() == (100_100, 300_050)


def test_uncommitted_upsert_is_not_visible(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.upsert(small_table(spark, [("a", 1)], COUNTS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_commit(patch)
        table.upsert(small_table(spark, [("a", 2), ("b", 2)], COUNTS_SCHEMA))
    assert table.read().collect() == [("a", 1)]


def test_landing_completes_partially_written_batch(spark, tmp_path):
    ddl = "id int, day date"
    monday = date(2026, 3, 2)
    tuesday = date(2026, 3, 3)
    table = LandingTable(spark, str(tmp_path), ddl, "id", "day")
    table.insert(small_table(spark, [(1, monday), (1, monday)], ddl), 0)
    table.insert(small_table(spark, [(2, monday)], ddl), 1)

    retried_batch = table.insert(
        small_table(spark, [(1, monday), (2, monday), (3, tuesday)], ddl), 1
    )

    assert sorted(retried_batch.rows.collect()) == [(2, monday), (3, tuesday)]
    assert table.read().count() == 3 and table.days() == [str(monday), str(tuesday)]
    assert all(f"day={tuesday}" in path for path in table.read([tuesday]).inputFiles())


def test_landing_ignores_orphaned_task_output(spark, tmp_path):
    ddl, monday = "id int, day date", date(2026, 3, 2)
    orphaned_dir = (
        tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / f"day={monday}"
    )
    spark.sql("SELECT 1 AS id, 0L AS batch").write.parquet(str(orphaned_dir))
    table = LandingTable(spark, str(tmp_path), ddl, "id", "day")
    table.insert(small_table(spark, [(1, monday)], ddl), 0)
    assert table.read().collect() == [(1, monday)]


def test_job_does_not_overwrite_existing_output(spark, awkward_data, tmp_path):
    first_run_df = score_profiles(spark, awkward_data, tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        score_profiles(spark, awkward_data, tmp_path)
    assert first_run_df.count() > 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_lookup_table_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        workspace.collect_small(spark.range(4), "the table", max_rows=3)
