"""Funding concentration by state, purpose, grade, employer and borrower."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_running_sums
from lendgauge.functions.numbers import round_to_decimal, null_to_zero, pct, total
from lendgauge.functions.reshape import create_literal_df
from lendgauge.functions.text import list_sql
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.operators.totals import Book, segment_totals, totals_by

# Maps each column to its title in the top-N table and the values of N to report.
TOP_LISTS = {
    "address_state": ("States", (1, 3, 5, 10)),
    "purpose": ("Purposes", (1, 3, 5)),
    "grade": ("Grades", (1, 3)),
}
# Herfindahl-Hirschman index (HHI) columns, their titles, and the conventional tier thresholds.
HHI_TITLES = {
    "address_state": "Geographic (State)",
    "purpose": "Loan Purpose",
    "grade": "Credit Grade",
    "term": "Loan Term",
}
MODERATE_HHI = 1500
HIGH_HHI = 2500


def state_concentration(book: Book) -> DataFrame:
    """Build a Pareto table of funding by state.

    Loans with a null state get their own row, so the cumulative share reaches 100%.
    """
    rank_window = Window.orderBy(
        F.desc("funded_amount"), F.asc_nulls_last("address_state")
    )
    total_funded = F.sum("funded_amount").over(Window.partitionBy())
    cumulative_funded = F.sum("funded_amount").over(rank_window)
    return totals_by(book, "address_state").select(
        F.row_number().over(rank_window).alias("funding_rank"),
        "address_state",
        "loans",
        F.col("funded_amount").alias("funded"),
        round_to_decimal("default_rate_pct").alias("default_rate_pct"),
        round_to_decimal(pct("funded_amount", total_funded)).alias("pct_of_funded"),
        round_to_decimal(pct(cumulative_funded, total_funded)).alias(
            "cumulative_pct_of_funded"
        ),
    )


def top_n_concentration(book: Book) -> DataFrame:
    """Compute the funding share of the top N states, purposes and grades."""
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("funded_amount"), "segment"
    )
    ranked = segment_totals(book, list(TOP_LISTS)).withColumn(
        "place", F.row_number().over(rank_window)
    )
    specs = [
        (name, title, n) for name, (title, limits) in TOP_LISTS.items() for n in limits
    ]
    specs_df = create_literal_df(
        ranked.sparkSession,
        (
            {"line": index, "source": name, "title": title, "top_n": n}
            for index, (name, title, n) in enumerate(specs)
        ),
        "line int, source string, title string, top_n int",
    )
    members = F.array_sort(F.collect_list(F.struct("place", "segment")))["segment"]
    return (
        specs_df.join(ranked, F.expr("source = dimension AND place <= top_n"), "left")
        .groupBy("line", F.col("title").alias("dimension"), "top_n")
        .agg(
            F.array_join(members, ", ").alias("members"),
            null_to_zero(pct(F.sum("funded_amount"), F.max("book_funded"))).alias(
                "share_of_funded_pct"
            ),
        )
        .orderBy("line")
        .drop("line")
    )


def hhi_concentration(book: Book) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of funding, the sum of squared percentage shares."""
    titles_sql = list_sql(text for pair in HHI_TITLES.items() for text in pair)
    share = pct("funded_amount", "book_funded")
    hhi = F.sum(share * share)
    tier = (
        F.when(hhi < MODERATE_HHI, f"Diversified (<{MODERATE_HHI})")
        .when(hhi <= HIGH_HHI, f"Moderate Concentration ({MODERATE_HHI}-{HIGH_HHI})")
        .otherwise(f"High Concentration (>{HIGH_HHI})")
    )
    return (
        segment_totals(book, list(HHI_TITLES))
        .filter("book_funded != 0")
        .groupBy("dimension")
        .agg(
            F.count("*").alias("distinct_buckets"),
            F.round(hhi, 2).alias("hhi_index"),
            tier.alias("concentration_tier"),
            F.min(F.struct(-share, "segment"))["segment"].alias("top_bucket"),
            F.round(F.max(share), 2).alias("top_bucket_share_pct"),
        )
        .withColumn("dimension", F.expr(f"map({titles_sql})[dimension]"))
    )


def exposure_curve(book: Book, column: str = "emp_title") -> DataFrame:
    """Compute the Lorenz curve of funding by ``column``, which may have high cardinality.

    Loans with a null value sort last, so they contribute only to total funding.
    """
    segments = totals_by(book, column).select(
        column,
        "funded_amount",
        F.col(column).isNotNull().cast("long").alias("segments"),
    )
    sort_keys = (F.desc("segments"), F.desc("funded_amount"), column)
    return (
        add_running_sums(segments, sort_keys, ["segments", "funded_amount"])
        .filter("segments = 1")
        .select(
            column,
            F.col("running_segments").alias("exposure_rank"),
            "funded_amount",
            pct("funded_amount", "total_funded_amount").alias("share_of_funded_pct"),
            pct("running_funded_amount", "total_funded_amount").alias("cum_funded_pct"),
            pct("running_segments", "total_segments").alias("cum_segment_pct"),
        )
    )


def repeat_borrowers(book: DataFrame) -> DataFrame:
    """Aggregate borrowers, funding and defaults by the number of distinct loans per borrower.

    Loans are deduplicated by keeping the highest ``total_payment``, since payments are cumulative.
    Ties prefer a charged-off row, then the largest loan amount. A single result row with
    ``loans_held = 1`` means that ``member_id`` is effectively just another loan id.
    """
    version = F.struct(
        "total_payment", F.expr(f"{IS_CHARGED_OFF_SQL} AS is_lost"), "loan_amount"
    )
    borrowers = (
        book.filter("member_id IS NOT NULL")
        .groupBy("member_id", "id")
        .agg(F.max(version).alias("loan"))
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loans_held"),
            total("loan.loan_amount").alias("funded"),
            F.max("loan.is_lost").alias("has_defaulted"),
        )
    )
    return (
        borrowers.groupBy("loans_held")
        .agg(
            F.count("*").alias("borrowers"),
            F.sum("funded").alias("funded_amount"),
            F.max("funded").alias("largest_exposure"),
            pct(F.count_if("has_defaulted"), F.count("*")).alias(
                "defaulted_borrowers_pct"
            ),
        )
        .orderBy("loans_held")
    )
