"""Portfolio-level margin, recovery and loss metrics based on amounts funded and received."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.numbers import null_to_zero, pct, total
from lendgauge.functions.reshape import explode_rows, create_single_row_df
from lendgauge.operators.totals import Book, Rollup, regroup, totals_by, drop_null_keys
from lendgauge.schema import (
    CHARGED_OFF,
    CLOSED_STATUSES,
    LONG_TERM,
    SHORT_TERM,
    SMALL_BUSINESS,
)

TOTAL_SEGMENT = "Total portfolio"
EXECUTIVE_GROUPINGS = (("loan_status", "grade", "term", "purpose"), ("address_state",))
TOP_STATES = 5


def portfolio_economics(book: Book) -> DataFrame:
    """Compute margin, recovery rate and portfolio shares per loan status and overall."""
    status_and_total_rows = explode_rows(
        [
            {"segment": TOTAL_SEGMENT, "is_total": True},
            {"segment": F.col("loan_status"), "is_total": False},
        ]
    )
    status_totals = totals_by(book, "loan_status")
    # Add a placeholder so that empty input still produces a total row.
    placeholder_df = create_single_row_df(status_totals.sparkSession)
    segments_df = status_totals.unionByName(
        placeholder_df, allowMissingColumns=True
    ).select("*", status_and_total_rows)

    def pct_of_total(column: str, total_col: str) -> Column:
        grand_total = F.max(F.when(F.col("is_total"), F.col(total_col))).over(
            Window.partitionBy()
        )
        return null_to_zero(pct(column, grand_total))

    return (
        drop_null_keys(regroup(segments_df, "segment", "is_total"), "segment")
        .select(
            "segment",
            "is_total",
            "loans",
            "funded_amount",
            "amount_received",
            "net_margin",
            null_to_zero("recovery_rate_pct").alias("recovery_rate_pct"),
            pct_of_total("loans", total_col="loans").alias("share_of_loans_pct"),
            pct_of_total("funded_amount", total_col="funded_amount").alias(
                "share_of_funded_pct"
            ),
            pct_of_total("net_margin", total_col="funded_amount").alias(
                "net_pct_of_funded"
            ),
        )
        .orderBy(F.desc("is_total"), "segment")
    )


def headline_risk_metrics(book: Book) -> DataFrame:
    """Return eleven headline risk metrics as ``metric, metric_value, unit`` rows.

    The default rate is reported for all loans and for closed loans, as open loans may still default.
    """
    is_charged_off = F.col("loan_status") == CHARGED_OFF
    loan_count = total("loans")
    funded = total("funded_amount")
    received = total("amount_received")
    default_count = total("charged_off_loans")
    closed_count = total("loans", F.col("loan_status").isin(*CLOSED_STATUSES))
    charged_off_funded = total("funded_amount", is_charged_off)
    recovered = total("amount_received", is_charged_off)
    metrics = (
        ("Loans in book", loan_count, "count"),
        ("Total funded", funded, "usd"),
        ("Total received", received, "usd"),
        ("Net margin", received - funded, "usd"),
        ("Portfolio recovery rate", pct(received, funded), "pct"),
        ("Default rate (all loans)", pct(default_count, loan_count), "pct"),
        ("Default rate (closed loans only)", pct(default_count, closed_count), "pct"),
        (
            "Open book still amortising",
            pct(loan_count - closed_count, loan_count),
            "pct",
        ),
        ("Recovery on charged-off loans", pct(recovered, charged_off_funded), "pct"),
        ("Net cash lost to charge-offs", charged_off_funded - recovered, "usd"),
        (
            "Charge-off loss as share of funded",
            pct(charged_off_funded - recovered, funded),
            "pct",
        ),
    )
    rows = (
        {
            "metric": name,
            "metric_value": null_to_zero(value).cast("double"),
            "unit": unit,
        }
        for name, value, unit in metrics
    )
    return totals_by(book, "loan_status").agg(explode_rows(rows))


def executive_summary(book: Book) -> DataFrame:
    """Return one row with size, return and losses, plus grade, term, purpose and state metrics."""
    rollup = Rollup.of(book, EXECUTIVE_GROUPINGS)

    def default_rate_pct(column: str, value: str) -> Column:
        in_segment = F.col(column) == value
        return pct(total("charged_off_loans", in_segment), total("loans", in_segment))

    top_states_funded = (
        drop_null_keys(totals_by(rollup, "address_state"), "address_state")
        .orderBy(F.desc("funded_amount"))
        .limit(TOP_STATES)
        .agg(total("funded_amount"))
    )
    term_risk_multiple = F.try_divide(
        default_rate_pct("term", LONG_TERM), default_rate_pct("term", SHORT_TERM)
    )
    return (
        totals_by(rollup, *EXECUTIVE_GROUPINGS[0])
        .agg(
            total("loans").alias("total_loans"),
            total("charged_off_loans").alias("charged_off_loans"),
            pct(total("charged_off_loans"), total("loans")).alias("default_rate_pct"),
            total("funded_amount").alias("funded_amount"),
            total("amount_received").alias("amount_received"),
            total("net_margin").alias("net_margin"),
            pct(total("net_margin"), total("funded_amount")).alias("return_pct"),
            (-total("margin_sum", F.col("loan_status") == CHARGED_OFF)).alias(
                "charge_off_loss"
            ),
            default_rate_pct("grade", "A").alias("grade_a_default_pct"),
            default_rate_pct("grade", "G").alias("grade_g_default_pct"),
            term_risk_multiple.alias("term_risk_multiple"),
            total("net_margin", F.col("purpose") == SMALL_BUSINESS).alias(
                "small_business_margin"
            ),
        )
        .select(
            "*",
            pct(top_states_funded.scalar(), "funded_amount").alias(
                "top5_state_share_pct"
            ),
        )
    )
