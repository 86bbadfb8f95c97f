"""Approximate profiling for datasets too large to profile exactly. Only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.numbers import pct, total
from lendgauge.functions.reshape import create_literal_df, explode_rows
from lendgauge.functions.text import quoted, text_sql
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.schema import LOAN_COLUMNS

QUARTILE_MEASURES = ("annual_income", "loan_amount", "installment", "dti")
# 2 ** 14 registers give a standard error of 0.8%; relative rank error is at most 1 / accuracy.
HLL_REGISTER_BITS = 14
QUINTILE_ACCURACY = 5_000
QUARTILE_ACCURACY = 1_000


def approx_distinct_profile(
    book: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per issue year and overall.

    The overall estimates (scope ``all``) come from merging the yearly HyperLogLog sketches.
    """
    # Hash values first: HLL sketches support only some types and ignore empty strings.
    hash_exprs = (
        f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)})) AS hash_{index}"
        for index, name in enumerate(columns)
    )
    stack_args = ", ".join(
        f"{text_sql(name)}, count(*) - count(hash_{index}),"
        f" hll_sketch_agg(hash_{index}, {HLL_REGISTER_BITS})"
        for index, name in enumerate(columns)
    )
    yearly_sketches = (
        book.selectExpr("issue_year", *hash_exprs)
        .groupBy("issue_year")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"stack({len(columns)}, {stack_args})").alias(
                "column_name", "nulls", "sketch"
            ),
        )
    )
    column_names_df = create_literal_df(
        book.sparkSession,
        ({"column_name": name} for name in columns),
        "column_name string",
    )
    scopes = F.expr("array_compact(array('all', lpad(string(issue_year), 4, '0')))")
    return (
        yearly_sketches.unionByName(column_names_df, allowMissingColumns=True)
        .withColumn("scope", F.explode(scopes))
        .groupBy("scope", "column_name")
        .agg(
            total("rows").alias("row_count"),
            total("nulls").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_income_quintiles(book: DataFrame) -> DataFrame:
    """Compute default rates by income quintile, with approximate bin edges and exact counts."""
    income = F.col("annual_income")
    inner_edges, max_income = book.agg(
        F.percentile_approx(income, [0.2, 0.4, 0.6, 0.8], QUINTILE_ACCURACY),
        F.max(income),
    ).first()
    edges = [
        F.lit(edge).cast("double")
        for edge in (*(inner_edges or [None] * 4), max_income)
    ]
    rows = []
    for index, edge in enumerate(edges):
        in_quintile = (
            (income <= edge) & (income > edges[index - 1]) if index else income <= edge
        )
        rows.append(
            {
                "quintile": index + 1,
                "upper_edge": edge,
                "loans": F.count_if(in_quintile),
                "charged_off_loans": F.count_if(
                    in_quintile & F.expr(IS_CHARGED_OFF_SQL)
                ),
            }
        )
    return (
        book.agg(explode_rows(rows))
        .filter("upper_edge IS NOT NULL")
        .withColumn("default_rate_pct", pct("charged_off_loans", "loans"))
    )


def approx_quartiles(
    book: DataFrame,
    group_col: str = "address_state",
    measures: Sequence[str] = QUARTILE_MEASURES,
) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max per measure and ``group_col``."""
    summaries = (
        {
            "measure": name,
            "value_count": F.count(name),
            "min_value": F.min(name).cast("double"),
            "quartiles": F.percentile_approx(
                F.col(name).cast("double"), [0.25, 0.5, 0.75], QUARTILE_ACCURACY
            ),
            "max_value": F.max(name).cast("double"),
        }
        for name in measures
    )
    return (
        book.groupBy(group_col)
        .agg(explode_rows(summaries))
        .filter(F.col(group_col).isNotNull() & (F.col("value_count") > 0))
        .selectExpr(
            *(quoted(group_col), "measure", "value_count", "min_value"),
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
            "max_value",
        )
    )
