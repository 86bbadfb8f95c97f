"""Jobs that track loans after origination using the servicing feed."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import materialize, run_concurrently
from lendgauge.operators import history, servicing
from lendgauge.plans.batches import DEFAULT_BATCHES, arrival_batches
from lendgauge.plans.inputs import load_book, load_updates
from lendgauge.schema import UPDATE_TYPES, to_ddl
from lendgauge.sources.incremental import (
    BatchLog,
    DeduplicatedLog,
    UpsertTable,
    MergeOnReadTable,
)
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data


def serviced_book(output: Output) -> MergeOnReadTable:
    """Open the table maintained by :func:`merge_loan_updates`; ``read`` returns all columns."""
    return MergeOnReadTable(
        output.spark,
        output.path("serviced_book"),
        to_ddl(servicing.SERVICED_TYPES),
        to_ddl(servicing.CHANGE_TYPES),
        servicing.apply_changes,
    )


def merge_loan_updates(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    batches: int = DEFAULT_BATCHES,
    compact: bool = False,
) -> DataFrame:
    """Merge the servicing feed into ``serviced_book``, seeded from the loan book on the first run.

    New updates are first appended in batches to ``update_journal``, a write-ahead log. Pending
    batches are then applied to the book and ``orphan_updates``, so each update is processed exactly
    once even if a run is interrupted. The cost of a batch depends only on its size. The book is
    fully rewritten only when the compaction threshold is reached or ``compact`` is set.
    """
    output = Output.of(spark, out)
    initial_df = servicing.init_servicing_columns(load_book(spark, data))
    book = serviced_book(output)
    journal = DeduplicatedLog(
        spark, output.path("update_journal"), to_ddl(UPDATE_TYPES), "update_id"
    )
    orphan_log = BatchLog(spark, output.path("orphan_updates"), to_ddl(UPDATE_TYPES))

    def append_new_updates() -> None:
        new_updates_df = materialize(journal.unseen(load_updates(spark, data)))
        for batch_filter in arrival_batches(new_updates_df, batches):
            journal.append(
                max(journal.last_batch, 0) + 1, new_updates_df.filter(batch_filter)
            )

    def quarantine_orphans() -> None:
        if pending_batches := journal.batches_after(orphan_log.last_batch):
            orphans_df = servicing.orphan_updates(
                book.last_copy(), journal.read(pending_batches)
            )
            orphan_log.append(journal.last_batch, orphans_df)

    def merge_into_book() -> None:
        for batch_id in journal.batches_after(book.last_batch):
            book.merge(
                batch_id, servicing.aggregate_loan_changes(journal.read([batch_id]))
            )

    run_concurrently(spark, [lambda: book.create(0, initial_df), append_new_updates])
    run_concurrently(spark, [quarantine_orphans, merge_into_book])
    if compact:
        book.compact()
    return book.read().select(
        "id",
        *servicing.SERVICED_FIELDS,
        "loan_quality",
        "updates_applied",
        "last_effective_at",
    )


def loan_status_history(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Incrementally update ``status_history``, rebuilding only the loans with new updates.

    ``history_updates`` logs the ingested updates and is written before the history table.
    """
    output = Output.of(spark, out)
    path = output.path("status_history")
    table = UpsertTable(spark, path, history.HISTORY_SCHEMA, "loan_id", unique=False)
    journal = DeduplicatedLog(
        spark, output.path("history_updates"), to_ddl(UPDATE_TYPES), "update_id"
    )

    status_updates_df = load_updates(spark, data).filter("loan_status IS NOT NULL")
    journal.append_unseen(journal.last_batch + 1, status_updates_df)
    affected_df = journal.read()
    if table.last_batch >= 0:
        new_df = journal.read(journal.batches_after(table.last_batch))
        affected_df = LookupTable(
            new_df.select("loan_id").distinct(), "loan_id"
        ).attach_to(affected_df, "semi")
    table.upsert(journal.last_batch, history.status_history(affected_df))
    return table.read()


def month_end_book(spark: SparkSession, data: Data) -> DataFrame:
    """Compute loan counts and cash received by status as of each month end."""
    return servicing.month_end_book(load_updates(spark, data))


def status_roll_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute loan status transition rates between consecutive month ends."""
    return servicing.status_roll_rates(load_updates(spark, data))


def vintage_default_curves(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the cumulative charge-off rate of each monthly vintage by months on book."""
    return servicing.vintage_default_curves(
        load_book(spark, data), load_updates(spark, data)
    )
