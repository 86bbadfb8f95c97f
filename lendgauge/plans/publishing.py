"""Jobs that publish the loan book to dashboards through a quality gate or as a star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge import __version__
from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.ordering import add_row_numbers
from lendgauge.distributed.staging import materialize, stage
from lendgauge.operators import deliveries, extracts, kpis, star
from lendgauge.operators.cleaning import add_missing_derived_columns
from lendgauge.plans.inputs import load_book, load_rules
from lendgauge.schema import LOAN_COLUMNS, LOAN_TYPES, to_ddl
from lendgauge.sources.incremental import BatchLog, UpsertTable, get_schema_ddl
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data, read_table

# Lineage columns stored with each row of the published loan book.
_STAMP_TYPES = {
    "extract_date": "date",
    "file_id": "bigint",
    "line_no": "bigint",
    "run_no": "bigint",
    "file_checksum": "string",
    "code_version": "string",
}


def published_book(output: Output) -> UpsertTable:
    """Return the loan table maintained by :func:`publish_gated_extracts`."""
    schema = to_ddl(LOAN_TYPES | _STAMP_TYPES)
    return UpsertTable(output.spark, output.path("published_book"), schema, "id")


def publish_gated_extracts(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Validate and audit new deliveries, publish those that pass, and return the run history.

    New manifests are first logged in ``taken_deliveries``, continuing the run number sequence.
    The job then writes ``run_history``, ``published_book`` and ``summary_kpis``, in that order.
    After an interruption, the next call completes the logged batches idempotently.
    """
    output = Output.of(spark, out)
    manifests = read_table(spark, data, "extract_files")
    delivery_log = BatchLog(
        spark,
        output.path("taken_deliveries"),
        f"{get_schema_ddl(manifests)}, run_no bigint",
    )
    history = BatchLog(
        spark, output.path("run_history"), to_ddl(deliveries.HISTORY_TYPES)
    )
    book = published_book(output)

    new_manifests = manifests.join(delivery_log.read(), "file_id", "anti")
    if not new_manifests.isEmpty():
        run_no = (F.col("row_no") + delivery_log.read().count()).alias("run_no")
        numbered = add_row_numbers(new_manifests, ["received_at", "file_id"])
        delivery_log.append(
            delivery_log.last_batch + 1, numbered.select(*manifests.columns, run_no)
        )
    for batch_id in delivery_log.batches_after(book.last_batch):
        _publish_batch(data, batch_id, delivery_log.read([batch_id]), history, book)
    output.table(
        "summary_kpis", kpis.summary_kpis(add_missing_derived_columns(book.read()))
    )
    return history.read().orderBy("run_no")


def build_star_schema(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Write ``fact_loan`` and the four ``dim_`` tables, and return the denormalized result.

    Rerunning into the same folder preserves the surrogate keys of dimension rows that still exist.
    """
    output = Output.of(spark, out)
    book = stage(load_book(spark, data).select(*LOAN_COLUMNS))

    def build_dimension(name: str) -> DataFrame:
        existing_df = output.read(f"dim_{name}") if output.has(f"dim_{name}") else None
        return star.dimension_table(book, name, existing_df)

    saved_tables = output.tables(
        {f"dim_{name}": partial(build_dimension, name) for name in star.DIMENSIONS}
    )
    dimensions = dict(zip(star.DIMENSIONS, saved_tables.values(), strict=True))
    fact = output.table("fact_loan", star.fact_table(book, dimensions))
    star.validate_referential_integrity(fact, dimensions)
    attributes = (column for columns in star.DIMENSIONS.values() for column in columns)
    return star.denormalize(fact, dimensions).select(
        "id",
        *star.KEYS.values(),
        "loan_status",
        "loan_amount",
        "total_payment",
        *attributes,
    )


def _publish_batch(
    data: Data,
    batch_id: int,
    manifests: DataFrame,
    history: BatchLog,
    book: UpsertTable,
) -> None:
    spark = manifests.sparkSession
    batch_files = LookupTable(manifests.select("file_id"), "file_id")
    lines = batch_files.attach_to(read_table(spark, data, "extract_lines"), "semi")
    parsed_lines = stage(deliveries.add_line_hashes(lines))
    validation_results = materialize(
        deliveries.validate_deliveries(parsed_lines, manifests, load_rules(spark, data))
    )
    accepted_files = LookupTable(
        validation_results.filter(F.col("outcome") == deliveries.PUBLISHED), "file_id"
    )
    loans = accepted_files.attach_to(
        parsed_lines.filter(F.col("verdict") == extracts.LOADED)
    )

    if batch_id > history.last_batch:
        last_run = history.read().orderBy(F.desc("run_no")).first()
        previous_totals = last_run.asDict() if last_run else {}
        history.append(
            batch_id,
            deliveries.run_history(
                validation_results, loans, book.read(), previous_totals
            ),
        )
    latest_loans = extracts.get_latest_loans(loans, "run_no", "file_checksum")
    loans_with_lineage = latest_loans.withColumn("code_version", F.lit(__version__))
    book.upsert(batch_id, extracts.get_loans_to_upsert(loans_with_lineage, book.read()))
