"""SQL views over a stored loan book that expose the same derived columns to every tool."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lendgauge.functions.text import quoted
from lendgauge.operators.cleaning import DERIVED_SQL
from lendgauge.operators.details import DETAIL_SQL
from lendgauge.operators.flags import OUTCOME_SQL
from lendgauge.schema import LOAN_COLUMNS

STAGING_VIEW = "loans_staging"
ENRICHED_VIEW = "loans_enriched"
DETAILS_VIEW = "loans_details"
KPI_VIEW = "loans_kpis"

# Select the stored issue_year instead of recomputing it, to preserve partition pruning.
_SOURCE_SQL = {name: name for name in (*LOAN_COLUMNS, "issue_year")}
_ENRICHED_SQL = {
    **_SOURCE_SQL,
    **{name: sql for name, sql in DERIVED_SQL.items() if name not in _SOURCE_SQL},
    **OUTCOME_SQL,
    "dti_pct": "100 * dti",
    "int_rate_pct": "100 * int_rate",
}
_KPI_SQL = {
    "total_loan_applications": "count(*)",
    "total_funded_amount": "coalesce(sum(loan_amount), 0)",
    "total_amount_received": "coalesce(sum(total_payment), 0)",
    "net_cash_margin": "coalesce(sum(total_payment), 0) - coalesce(sum(loan_amount), 0)",
    "avg_interest_rate": "100 * avg(int_rate)",
    "avg_dti": "100 * avg(dti)",
    "default_rate_pct": "try_divide(100D * sum(is_charged_off), count(*))",
    "distinct_statuses": "count(DISTINCT loan_status)",
    "first_issue_date": "min(issue_date)",
    "last_issue_date": "max(issue_date)",
    "null_issue_dates": "count_if(issue_date IS NULL)",
}


def publish_views(
    spark: SparkSession, table_path: str, database: str | None = None
) -> dict[str, str]:
    """Create or replace the four views over a cleaned Parquet loan book and return their SQL names.

    The views are persisted in the catalog if ``database`` is given, and are temporary otherwise.
    """
    prefix, view_type = (
        (f"{quoted(database)}.", "VIEW") if database else ("", "TEMPORARY VIEW")
    )
    definitions = {
        STAGING_VIEW: (_SOURCE_SQL, f"parquet.{quoted(table_path)}"),
        ENRICHED_VIEW: (_ENRICHED_SQL, prefix + STAGING_VIEW),
        DETAILS_VIEW: (DETAIL_SQL, prefix + STAGING_VIEW),
        KPI_VIEW: (_KPI_SQL, prefix + ENRICHED_VIEW),
    }
    for name, (columns, source) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{name} AS {_select_sql(columns)} FROM {source}"
        )
    return {name: prefix + name for name in definitions}


def _select_sql(columns: Mapping[str, str]) -> str:
    return "SELECT " + ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
