"""Reconcile breakdowns with portfolio totals, and the loan book with its servicing feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.functions.numbers import pct, total
from lendgauge.operators.overview import OVERVIEW_DIMENSIONS
from lendgauge.operators.segments import BAND_DIMENSIONS
from lendgauge.operators.servicing import SERVICED_FIELDS, latest_loan_state
from lendgauge.operators.totals import Book, totals_by_dimension

CHARTED_DIMENSIONS = (*OVERVIEW_DIMENSIONS, "loan_status", "grade", *BAND_DIMENSIONS)


def breakdown_coverage(
    book: Book, dimensions: Sequence[str] = CHARTED_DIMENSIONS
) -> DataFrame:
    """Report how much of the portfolio's loan count and funded amount each breakdown covers.

    A loan is unassigned if its dimension value is null or falls outside every band.
    """
    has_segment = F.col("segment").isNotNull()
    return (
        totals_by_dimension(book, dimensions)
        .groupBy("dimension")
        .agg(
            total("loans", has_segment).alias("shown_loans"),
            total("loans", ~has_segment).alias("unassigned_loans"),
            total("funded_amount", has_segment).alias("shown_funded"),
            total("funded_amount", ~has_segment).alias("unassigned_funded"),
            pct(total("loans", has_segment), F.sum("loans")).alias("coverage_pct"),
        )
        .orderBy("coverage_pct", "dimension")
    )


def feed_reconciliation(book: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Compare the book with each loan's latest feed state, grouped by book and feed status.

    ``found_in`` is ``both``, ``book`` or ``feed``. Every book row is counted, and feed-only loans
    are counted once. A field can conflict only when it is non-null on both sides.
    """
    feed_df = latest_loan_state(updates_df).selectExpr(
        "loan_id AS id",
        "true AS in_feed",
        *(f"{name} AS feed_{name}" for name in SERVICED_FIELDS),
    )
    loans_df = book.selectExpr("id", "true AS in_book", *SERVICED_FIELDS)
    found_in = F.expr("if(in_book, if(in_feed, 'both', 'book'), 'feed')")
    payment_diff = F.col("feed_total_payment").cast("long") - F.col("total_payment")
    return (
        LookupTable(feed_df, "id")
        .pair_with(loans_df)
        .withColumn("found_in", found_in)
        .withColumnsRenamed(
            {"loan_status": "book_status", "feed_loan_status": "feed_status"}
        )
        .groupBy("found_in", "book_status", "feed_status")
        .agg(
            F.count("*").alias("loans"),
            F.expr("count_if(grade != feed_grade) AS grade_conflicts"),
            F.count_if(payment_diff != 0).alias("payment_conflicts"),
            total(payment_diff).alias("payment_gap_usd"),
        )
        .orderBy("found_in", F.desc("loans"))
    )
