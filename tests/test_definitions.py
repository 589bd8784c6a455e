"""Check each job with an exact result against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playstrata.cli import get_jobs
from playstrata.definitions import list_defined_jobs, get_job_sql
from tests import edge_data
from tests.helpers import (
    LARGE_DATA_CONFIG,
    assert_same_table,
    changed_settings,
    physical_plan,
    run_sql,
)

FACT_TABLES = (
    "activity_log",
    "log_lines",
    "activity_feed",
    "profile_requests",
    "player_profiles",
)
SETTINGS = {"awkward_data": LARGE_DATA_CONFIG, "sample_data": {}, "empty_data": {}}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return edge_data.write_all(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(FACT_TABLES, [])
    )


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Return the data folder and a future per job. Planning dominates small jobs, so they run concurrently."""
    folder = request.getfixturevalue(request.param)

    def run_job(job: str):
        result_df = get_jobs()[job](spark, folder)
        return result_df.toArrow(), physical_plan(result_df)

    with changed_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return folder, {job: pool.submit(run_job, job) for job in list_defined_jobs()}


@pytest.mark.parametrize("job", list_defined_jobs())
def test_job_matches_sql_definition(runs, empty_data, job):
    folder, futures = runs
    if (job, folder) == ("persona_map", empty_data):
        assert "4 personas need as many clusters" in str(futures[job].exception())
        return
    table, plan = futures[job].result()
    assert_same_table(table, run_sql(folder, get_job_sql(job)))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("job", ["label_plays"])
def test_jobs_do_not_depend_on_adaptive_execution(spark, awkward_data, job):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_table(
            get_jobs()[job](spark, awkward_data),
            run_sql(awkward_data, get_job_sql(job)),
        )
