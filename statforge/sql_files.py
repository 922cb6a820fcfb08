"""Reference SQL kept beside the queries, for checking them against DuckDB.

Each ``sql/<name>.sql`` file states in plain SQL what the query of that name
returns, written in a different shape from the Spark plan (correlated
subqueries, join-back) so that the two cannot share a mistake.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("statforge.plans", "statforge.operators")

# Queries that return the same rows as another query's SQL states: the
# per-statistic union of the report is the backfill report built another way.
SAME_AS = {"union_metric_rows": "backfill_report"}


def reference_sql() -> dict[str, str]:
    """Name to SQL text of every reference query shipped with the library."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    for name, other in SAME_AS.items():
        out[name] = out[other]
    return out
