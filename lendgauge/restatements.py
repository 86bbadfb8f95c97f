"""DuckDB reference queries for cross-checking the results of the Spark jobs.

Each ``sql/<job>.sql`` file next to a job's module contains a query over the input tables. It may
reference the shared tables defined in ``plans/sql/shared``, which are prepended as CTEs.
"""

import re
from collections.abc import Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable

# Free-text columns that the reference queries omit.
FREE_TEXT_COLUMNS = {
    "policy_recommendations": ("trigger_text", "threshold", "rationale", "caveat"),
    "portfolio_drift": ("interpretation",),
    "profile_columns": ("data_type",),
    "quality_audit": ("message",),
    "risk_findings": ("interpretation", "caveat"),
    "stress_test": ("description",),
    "validation_suite": ("message",),
}
# Non-default options that a job needs in order to match its reference query.
REFERENCE_QUERY_OPTIONS = {"audit_history": {"backfill_months": 0}}


def load_reference_queries() -> dict[str, str]:
    """Load the reference queries as self-contained SQL statements, keyed by name."""
    package = files("lendgauge")
    ctes = _read_sql_files(package / "plans" / "sql" / "shared")
    queries = _read_sql_files(package / "plans" / "sql") | _read_sql_files(
        package / "streaming" / "sql"
    )
    return {name: _prepend_ctes(query, ctes) for name, query in queries.items()}


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sorted(directory.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def _prepend_ctes(query: str, ctes: Mapping[str, str]) -> str:
    cte_sql = ",\n".join(
        f"{name} AS (\n{ctes[name]}\n)"
        for name in _resolve_cte_dependencies(query, ctes)
    )
    if not cte_sql:
        return query
    if query.startswith("WITH "):
        return f"WITH {cte_sql},\n{query.removeprefix('WITH ')}"
    return f"WITH {cte_sql}\n{query}"


def _resolve_cte_dependencies(query: str, ctes: Mapping[str, str]) -> list[str]:
    """Return the shared CTEs that ``query`` transitively depends on, in topological order."""
    direct_deps = (
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", query) if name in ctes
    )
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*_resolve_cte_dependencies(ctes[name], ctes), name)
    )
    return list(dict.fromkeys(ordered_deps))
