"""Reference queries in plain DuckDB SQL for the jobs that produce exact results.

Each query is stored in the ``sql`` directory next to its job and reads the input tables through
views of the same name. An ``{other_job}`` placeholder expands to that job's query. The queries
favour clarity over scalability, and the tests validate the Spark jobs against them.
"""

import re
from functools import cache
from importlib import resources

PACKAGES = ("playstrata.plans", "playstrata.streaming")

# Rollup CTEs aggregate features from log rows; scoring CTEs cover every entity a model can label.
ROLLUP_CTES = ("player", "merged", "daily")
SCORING_CTES = (*ROLLUP_CTES, "profile", "request")


def list_defined_jobs() -> list[str]:
    """Return the names of all jobs that have a reference query."""
    return sorted(_find_sql_files())


def get_job_sql(job: str) -> str:
    """Return a complete query that reproduces the job's output with default options."""
    return with_shared_ctes(_load_query(job))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries."""
    ctes = [
        _read_shared_sql("inputs"),
        *[
            _read_shared_sql("rollup").replace("{subject}", subject)
            for subject in ROLLUP_CTES
        ],
        *[
            _read_shared_sql("scoring").replace("{subject}", subject)
            for subject in SCORING_CTES
        ],
        _read_shared_sql("labelled"),
    ]
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query.strip()}\n)"


def _load_query(job: str) -> str:
    sql = _find_sql_files()[job].read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: _load_query(match[1]), sql)


@cache
def _find_sql_files() -> dict:
    return {
        file.name.removesuffix(".sql"): file
        for package in PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def _read_shared_sql(name: str) -> str:
    file = resources.files("playstrata.plans") / "sql" / "shared" / f"{name}.sql"
    return file.read_text(encoding="utf-8").strip()
