"""Portfolio projections: expected loss, scheduled instalments and approval cutoff analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.numbers import pct, total
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.operators.totals import Book, totals_by
from lendgauge.schema import CHARGED_OFF, CLOSED_STATUSES, SUB_GRADES

MIN_CLOSED_LOANS = 100

_TERM_MONTHS_SQL = "try_cast(regexp_extract(term, '^([0-9]{1,3}) months$') AS INT)"


def expected_loss(
    book: Book,
    by: Sequence[str] = ("term", "grade"),
    min_closed: int = MIN_CLOSED_LOANS,
) -> DataFrame:
    """Estimate the expected loss on each group's open loans from its closed loans.

    Expected loss is open principal times probability of default (PD) times loss given default
    (LGD). PD is the share of closed loans that defaulted, and LGD is the share of defaulted
    principal not recovered. Groups with fewer than ``min_closed`` closed loans fall back to the
    portfolio-wide PD and LGD; ``basis`` indicates which rates were used.
    """
    status = F.col("loan_status")
    is_closed = F.coalesce(status.isin(*CLOSED_STATUSES), F.lit(False))
    has_history = F.col("closed_loans") >= min_closed

    def historical_pct(numerator: str, denominator: str) -> Column:
        book_num, book_den = (
            F.sum(c).over(Window.partitionBy()) for c in (numerator, denominator)
        )
        return F.when(has_history, pct(numerator, denominator)).otherwise(
            pct(book_num, book_den)
        )

    pd_pct = F.col("default_probability_pct")
    lgd_pct = F.col("loss_given_default_pct")
    loss = F.when(pd_pct == 0, 0).otherwise(
        F.col("open_funded") * pd_pct * lgd_pct / 10_000
    )
    return (
        totals_by(book, *by, "loan_status")
        .groupBy(*by)
        .agg(
            total("loans", ~is_closed).alias("open_loans"),
            total("funded_amount", ~is_closed).alias("open_funded"),
            total("loans", is_closed).alias("closed_loans"),
            total("charged_off_loans").alias("defaults"),
            total("funded_amount", status == CHARGED_OFF).alias("defaulted"),
            total(-F.col("net_margin"), status == CHARGED_OFF).alias("lost"),
        )
        .select(
            *by,
            "open_loans",
            "open_funded",
            "closed_loans",
            F.when(has_history, "own").otherwise("book").alias("basis"),
            historical_pct("defaults", denominator="closed_loans").alias(
                "default_probability_pct"
            ),
            historical_pct("lost", denominator="defaulted").alias(
                "loss_given_default_pct"
            ),
        )
        .filter("open_loans > 0")
        .withColumn("expected_loss_usd", loss)
        .orderBy(F.desc("expected_loss_usd"), *by)
    )


def instalment_schedule(book: DataFrame) -> DataFrame:
    """Return the contractual instalments due per month and the portion from charged-off loans.

    Payments start the month after issue and run for the full term. Loans are pre-aggregated by
    issue month and term before being exploded into one row per payment month.
    """
    cohorts_df = book.groupBy(
        F.trunc("issue_date", "month").alias("issue_month"), "term"
    ).agg(
        F.count("*").alias("loans"),
        total("installment").alias("due"),
        total("installment", F.expr(IS_CHARGED_OFF_SQL)).alias("charged_off"),
    )
    payment_numbers_sql = (
        f"if({_TERM_MONTHS_SQL} > 0, sequence(1, {_TERM_MONTHS_SQL}), NULL)"
    )
    return (
        cohorts_df.selectExpr("*", f"explode({payment_numbers_sql}) AS payment_no")
        .groupBy(F.expr("add_months(issue_month, payment_no) AS due_month"))
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("due").alias("instalments_due"),
            F.sum("charged_off").alias("due_from_charged_off"),
        )
        .filter("due_month IS NOT NULL")
        .orderBy("due_month")
    )


def approval_cutoffs(
    book: Book, column: str = "sub_grade", cutoffs: Sequence[str] = SUB_GRADES
) -> DataFrame:
    """Return cumulative portfolio metrics for the loans approved at each cutoff.

    ``cutoffs`` lists values of ``column`` from best to worst. Loans with an unlisted value are
    approved at every cutoff. ``is_best`` flags the cutoff with the largest margin.
    """
    step = F.array_position(F.lit(list(cutoffs)), F.col(column)).cast("int")
    global_window = Window.partitionBy()
    running_window = Window.orderBy(F.asc_nulls_first("step"))

    def cumsum(name: str) -> Column:
        return F.sum(name).over(running_window)

    return (
        totals_by(book, column)
        .withColumn("step", step)
        .select(
            "step",
            F.col(column).alias("last_approved"),
            cumsum("loans").alias("approved_loans"),
            pct(cumsum("loans"), F.sum("loans").over(global_window)).alias(
                "approval_rate_pct"
            ),
            cumsum("funded_amount").alias("funded"),
            pct(cumsum("charged_off_loans"), cumsum("loans")).alias("default_rate_pct"),
            cumsum("net_margin").alias("margin"),
            (cumsum("net_margin") - F.sum("net_margin").over(global_window)).alias(
                "margin_impact_usd"
            ),
        )
        .filter("step > 0")
        .withColumn("is_best", F.col("margin") == F.max("margin").over(global_window))
    )
