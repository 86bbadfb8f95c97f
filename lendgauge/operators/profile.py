"""Exact data profiling for a loan book: column statistics, grain and known data quality issues."""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.quantiles import exact_quantiles
from lendgauge.functions.numbers import null_to_zero, pct, total
from lendgauge.functions.reshape import (
    create_literal_df,
    column_name_at,
    unpivot_columns,
)
from lendgauge.functions.text import quoted, text_sql
from lendgauge.operators.audit import PAYMENT_GAP_SQL
from lendgauge.operators.cleaning import clean_columns
from lendgauge.operators.rules import find_duplicate_ids
from lendgauge.schema import LOAN_COLUMNS, LOAN_TYPES, MEASURE_COLUMNS, NUMERIC_COLUMNS

PROFILED_COLUMNS = (
    *LOAN_COLUMNS,
    "issue_year",
    "issue_month",
    "issue_month_name",
    "issue_month_short",
    "loan_quality",
)
QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
SANITY_SQL = {
    "row_count": "count(*)",
    "distinct_statuses": "count(DISTINCT loan_status)",
    "null_issue_dates": "count_if(issue_date IS NULL)",
    "first_issue_date": "min(issue_date)",
    "last_issue_date": "max(issue_date)",
}

_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def profile_columns(
    book: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return the data type, null count, exact distinct count and range of each column.

    Columns of the same type are unpivoted and counted by value, so each is read once and shuffled
    in its native type. A ``count(DISTINCT ...)`` per column would instead produce expanded rows
    with a field for every profiled column.
    """
    dtypes = dict(book.select(*columns).dtypes)
    by_type = defaultdict(list)
    for name, dtype in dtypes.items():
        by_type[dtype].append(name)
    profiles = (
        _profile_same_type_columns(book, names, dtype)
        for dtype, names in by_type.items()
    )
    columns_df = create_literal_df(
        book.sparkSession,
        ({"column_name": name, "data_type": dtype} for name, dtype in dtypes.items()),
        "column_name string, data_type string",
    )
    return (
        columns_df.join(reduce(DataFrame.unionByName, profiles), "column_name", "left")
        .fillna(0, ["null_count", "null_pct", "distinct_count"])
        .orderBy(F.desc("null_count"), "column_name")
    )


def null_counts(book: DataFrame, columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Count nulls per column in a single scan, without shuffling the input rows."""
    return _aggregate_per_column(
        book,
        columns,
        null_count="count_if({0} IS NULL)",
        null_pct="100D * count_if({0} IS NULL) / greatest(count(*), 1)",
    )


def numeric_ranges(
    book: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute each measure's count, mean, sample standard deviation, min and max in one scan."""
    return _aggregate_per_column(
        book,
        columns,
        value_count="count({0})",
        mean_value="avg({0})",
        std_dev="stddev_samp({0})",
        min_value="double(min({0}))",
        max_value="double(max({0}))",
    )


def describe_numeric(
    book: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return the :func:`numeric_ranges` statistics plus exact quartiles."""
    values_df = book.select(unpivot_columns(columns, "position", "value", "double"))
    quartiles_df = exact_quantiles(values_df, "value", QUARTILES, by=["position"])
    named_quartiles_df = quartiles_df.withColumn(
        "column_name", column_name_at(columns, "position")
    )
    return (
        numeric_ranges(book, columns)
        .join(named_quartiles_df, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def post_load_summary(book: DataFrame, *by: str) -> DataFrame:
    """Return post-load sanity metrics: row count, distinct statuses, issue date nulls and range."""
    return book.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in SANITY_SQL.items())
    )


def book_fingerprint(
    raw_df: DataFrame,
    expected_rows: int | None = None,
    expected_funded: int | None = None,
    expected_received: int | None = None,
) -> DataFrame:
    """Return one row of control totals; ``is_verified`` is true if they match expected values."""
    id_totals_df = raw_df.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.sum("loan_amount").alias("funded"),
        F.sum("total_payment").alias("received"),
    )
    expected = {
        "column_count": len(LOAN_COLUMNS),
        "row_count": expected_rows,
        "funded": expected_funded,
        "received": expected_received,
    }
    checks = (
        f"{name} = {value:d}" for name, value in expected.items() if value is not None
    )
    return id_totals_df.agg(
        F.lit(len(raw_df.columns)).alias("column_count"),
        total("rows").alias("row_count"),
        F.count("*").alias("distinct_ids"),
        (total("rows") - F.count("*")).alias("duplicate_ids"),
        total("funded").alias("funded"),
        total("received").alias("received"),
    ).withColumn("is_verified", F.expr(" AND ".join(checks)))


def duplicate_loan_ids(raw_df: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and overcounted amounts per duplicate id.

    Full rows are compared as delivered, and only for the few ids known to have duplicates.
    """
    loans_df = clean_columns(
        raw_df, {name: LOAN_TYPES[name] for name in NUMERIC_COLUMNS}
    )
    versions_df = (
        find_duplicate_ids(loans_df)
        .attach_to(loans_df, "semi")
        .groupBy(*LOAN_COLUMNS)
        .count()
    )

    def sum_excess(amount_col: str) -> Column:
        return null_to_zero(
            F.sum(F.col(amount_col) * F.col("count")) - F.max(amount_col)
        )

    return versions_df.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        sum_excess("loan_amount").alias("excess_funded"),
        sum_excess("total_payment").alias("excess_received"),
    )


def payment_gap_stats(
    book: DataFrame, by: Sequence[str] = ("loan_status", "term")
) -> DataFrame:
    """Summarize days from issue to last payment, and count loans that repaid less than principal.

    The median is computed from a frequency table of gaps, whose size is bounded by the date range.
    """
    gap_counts_df = book.groupBy(*by, F.expr(f"{PAYMENT_GAP_SQL} AS gap")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("total_payment") < F.col("loan_amount")).alias("underpaid"),
    )
    window = Window.partitionBy(*by)
    gap = F.col("gap")
    n_dated = F.sum(F.when(gap.isNotNull(), F.col("rows")))
    mid_offset = F.col("past_middle")
    middle_sum = F.min(F.when(mid_offset >= 0, gap)) + F.min(
        F.when(mid_offset > 0, gap)
    )
    return (
        gap_counts_df.withColumn(
            "past_middle", 2 * n_dated.over(window.orderBy(gap)) - n_dated.over(window)
        )
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("loans"),
            null_to_zero(n_dated).alias("dated_loans"),
            F.min(gap).alias("min_gap_days"),
            (middle_sum / 2).alias("median_gap_days"),
            F.max(gap).alias("max_gap_days"),
            total("rows", gap < 0).alias("paid_before_issue"),
            total("rows", gap < 365).alias("within_a_year"),
            F.sum("underpaid").alias("underpaid_loans"),
        )
    )


def _aggregate_per_column(
    book: DataFrame, columns: Sequence[str], **metrics: str
) -> DataFrame:
    """Return one row of ``metrics`` per column; each is aggregate SQL with ``{0}`` as the column."""
    args = ", ".join(
        expr
        for name in columns
        for expr in (
            text_sql(name),
            *(sql.format(quoted(name)) for sql in metrics.values()),
        )
    )
    return book.selectExpr(
        f"stack({len(columns)}, {args}) AS (column_name, {', '.join(metrics)})"
    )


def _profile_same_type_columns(
    book: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    value = F.col("value")
    numeric_value = (value if dtype.startswith(_NUMBER_TYPES) else F.lit(None)).cast(
        "double"
    )
    date_value = (value if dtype == "date" else F.lit(None)).cast("date")
    null_count = total("count", value.isNull())
    return (
        book.select(unpivot_columns(columns, "position", "value", dtype))
        .groupBy("position", "value")
        .count()
        .groupBy(column_name_at(columns, "position").alias("column_name"))
        .agg(
            null_count.alias("null_count"),
            F.round(pct(null_count, F.sum("count")), 2).alias("null_pct"),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(date_value).alias("min_date"),
            F.max(date_value).alias("max_date"),
        )
    )
