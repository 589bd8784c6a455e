"""Test helpers for writing input tables and comparing results."""

import json
import math
import os
import threading
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from playstrata.schema import MEASURES
from playstrata.sources import files
from playstrata.sources.versions import COMMITS_FOLDER
from playstrata.sources.workspace import small_table

INT = pa.int64()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us")
LOG_FIELDS = {"user_id": INT, "game_name": TEXT, "behavior": TEXT, "value": TEXT}
TABLE_FIELDS = {
    "activity_log": {**LOG_FIELDS, "extra": TEXT},
    "log_lines": {"line_id": INT, "file_name": TEXT, "line_text": TEXT},
    "activity_feed": {
        "record_id": INT,
        **LOG_FIELDS,
        "logged_at": TIME,
        "received_at": TIME,
    },
    "profile_requests": {
        "request_id": INT,
        "user_id": INT,
        "sent_at": TIME,
        "received_at": TIME,
        "body": TEXT,
    },
    "player_profiles": {
        "profile_id": INT,
        "user_id": INT,
        **dict(zip(MEASURES, [REAL, REAL, REAL, INT, INT, REAL])),
        "game_specific_hours": pa.list_(pa.struct({"game_name": TEXT, "hours": REAL})),
    },
    "saved_models": {
        "model_name": TEXT,
        "kind": TEXT,
        "top_games": pa.list_(TEXT),
        **dict.fromkeys(["lambdas", "means", "scales"], pa.list_(REAL)),
        **dict.fromkeys(["components", "centroids"], pa.list_(pa.list_(REAL))),
        "cluster_personas": pa.list_(pa.int32()),
    },
    "personas": {"persona_code": INT, "persona": TEXT, "marketing_action": TEXT},
    "franchises": {"franchise": TEXT, "title_pattern": TEXT},
}

# Force the query plans used for large inputs: no automatic broadcasts or partition coalescing.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

STAGES_BETWEEN_FAILURES = 2


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def summing_task_metric(spark: SparkSession, folder: Path, group: str, metric: str):
    """Record an event log and yield a function that sums a task metric after the block exits."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    folder.mkdir()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )

    def sum_metric() -> int:
        events = map(json.loads, (folder / "events").read_bytes().splitlines())
        task_metrics = filter(None, (event.get("Task Metrics") for event in events))
        return sum(metrics[group][metric] for metrics in task_metrics)

    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield sum_metric
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def counting_rows_read(spark: SparkSession, folder: Path):
    return summing_task_metric(spark, folder, "Input Metrics", "Records Read")


def counting_rows_shuffled(spark: SparkSession, folder: Path):
    return summing_task_metric(
        spark, folder, "Shuffle Write Metrics", "Shuffle Records Written"
    )


@contextmanager
def losing_executors(spark: SparkSession):
    """Simulate repeated executor loss by dropping local shuffle outputs and cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_stage_ids = []

    def inject_failures():
        while not stop_event.wait(0.002):
            latest_stage_id = max(tracker.getActiveStageIds(), default=-1)
            if (
                latest_stage_id
                >= max(affected_stage_ids, default=0) + STAGES_BETWEEN_FAILURES
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in spark._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                affected_stage_ids.append(latest_stage_id)

    fault_injector = threading.Thread(target=inject_failures)
    fault_injector.start()
    try:
        # Use more tasks than cores so some have yet to fetch their input when a failure occurs.
        with changed_settings(
            spark, {"spark.sql.shuffle.partitions": str(3 * os.cpu_count())}
        ):
            yield
    finally:
        stop_event.set()
        fault_injector.join()
    stages = filter(None, map(tracker.getStageInfo, affected_stage_ids))
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage had to be run again"


def crash_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make every writer fail after writing a version but before committing it."""
    create_marker = files.create_marker

    def fail_on_commit(spark: SparkSession, path: str) -> None:
        if COMMITS_FOLDER in path:
            raise OSError("the writer died")
        create_marker(spark, path)

    patch.setattr(files, "create_marker", fail_on_commit)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file using the named input table's schema."""
    fields = TABLE_FIELDS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def make_log(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    ddl = "user_id bigint, game_name string, behavior string, hours double"
    return small_table(spark, rows, ddl)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for table in TABLE_FIELDS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(source)).create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_rows(actual), _rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def to_pandas_by_user(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().sort_by("user_id").to_pandas()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
