"""Validate delivered extracts for publication and compute their effect on the loan book.

Deliveries apply in run order but are processed in a single batch: each loan's rows are ordered by
run, a delta is computed for each row, and running sums give the book totals after every run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_running_sums
from lendgauge.functions.numbers import null_to_zero
from lendgauge.operators import extracts
from lendgauge.operators.audit import failed_gates
from lendgauge.operators.flags import OUTCOME_SQL
from lendgauge.operators.rules import ColumnRule

PUBLISHED = "published"
# SQL for one loan's contribution to each book total.
BOOK_TOTALS = {
    "book_loans": "1",
    "book_charged_off": OUTCOME_SQL["is_charged_off"],
    "book_funded": "coalesce(loan_amount, 0)",
    "book_received": "coalesce(total_payment, 0)",
}
HISTORY_TYPES = {
    "file_id": "bigint",
    "run_no": "bigint",
    "outcome": "string",
    "failed_checks": "string",
    **dict.fromkeys(("inserted_loans", "replaced_loans", *BOOK_TOTALS), "bigint"),
}


def add_line_hashes(lines: DataFrame) -> DataFrame:
    """Parse the lines and replace ``line_text`` with a ``line_hash``."""
    hashed = extracts.parse_lines(lines).withColumn(
        "line_hash", F.xxhash64("line_no", "line_text")
    )
    return hashed.drop("line_text")


def validate_deliveries(
    parsed: DataFrame, manifests: DataFrame, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return the ``outcome``, ``failed_checks`` and ``file_checksum`` for each delivery manifest.

    ``parsed`` must include the ``line_hash`` column from :func:`add_line_hashes`.
    """
    checksum = F.lower(F.lpad(F.hex(F.bit_xor("line_hash")), 16, "0")).alias(
        "file_checksum"
    )
    check_results = (
        extracts.file_fingerprints(parsed, manifests).select("file_id", "verdict"),
        extracts.validate_files(parsed).select("file_id", "status"),
        failed_gates(
            parsed.filter(F.col("verdict") == extracts.LOADED), "file_id", rules
        ),
        parsed.groupBy("file_id").agg(checksum),
    )
    deliveries = manifests.select("file_id", "run_no", "extract_date")
    for result in check_results:
        deliveries = deliveries.join(result, "file_id", "left")
    outcome = (
        F.when(F.col("verdict") != "verified", F.col("verdict"))
        .when(F.col("status") != extracts.LOADED, "malformed")
        .when(F.col("failed_checks").isNotNull(), "gate_failed")
        .otherwise(PUBLISHED)
    )
    failed_checks = F.when(outcome == "gate_failed", F.col("failed_checks"))
    validated = deliveries.withColumns(
        {"outcome": outcome, "failed_checks": failed_checks}
    )
    return validated.drop("verdict", "status")


def run_history(
    deliveries: DataFrame,
    loans: DataFrame,
    book: DataFrame,
    opening_totals: Mapping[str, int],
) -> DataFrame:
    """Build one run history row for each of the validated ``deliveries``.

    ``loans`` holds the rows of the published deliveries, with ids unique within each file. ``book``
    is the loan book before these runs, and ``opening_totals`` holds its totals.
    """
    measures = (F.expr(f"bigint({sql}) AS {name}") for name, sql in BOOK_TOTALS.items())
    version = F.struct("extract_date", "file_id", *measures).alias("new")
    existing_loans = book.join(loans, "id", "semi").select(
        "id", F.lit(0).alias("run_no"), version
    )
    prior_runs_window = (
        Window.partitionBy("id")
        .orderBy("run_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        loans.select("id", "run_no", version)
        .unionByName(existing_loans)
        .withColumn("old", F.max("new").over(prior_runs_window))
        .filter("old IS NULL OR new > old")
        .groupBy("run_no")
        .agg(
            F.count_if(F.isnull("old")).alias("inserted_loans"),
            F.count("old").alias("replaced_loans"),
            *(
                F.sum(F.col(f"new.{n}") - null_to_zero(f"old.{n}")).alias(n)
                for n in BOOK_TOTALS
            ),
        )
    )
    runs = deliveries.join(deltas, "run_no", "left").fillna(0, deltas.columns)
    totals = {
        name: F.col(f"running_{name}") + opening_totals.get(name, 0)
        for name in BOOK_TOTALS
    }
    cumulative = add_running_sums(runs, ["run_no"], list(BOOK_TOTALS))
    return cumulative.withColumns(totals).select(*HISTORY_TYPES)
