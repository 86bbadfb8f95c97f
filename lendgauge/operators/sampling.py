"""Reproducible random sampling of the loan book, stratified by loan status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import join_null_safe
from lendgauge.distributed.ordering import add_row_numbers
from lendgauge.distributed.staging import broadcast_if_small, materialize
from lendgauge.functions.text import trim_sql
from lendgauge.schema import LOAN_COLUMNS, require_columns

SAMPLE_ROWS = 600
SAMPLE_SEED = 42
HASH_BUCKETS = 1 << 15


def stratified_sample(
    raw_df: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` raw rows (or all, if fewer) and add ``stratum_rows``.

    Each status gets a proportional quota, filled by systematic sampling in hash order. Every row
    in a stratum, including duplicates, is equally likely to be selected regardless of input order.
    To avoid a global sort, row counts per hash bucket identify the buckets that contain a sampled
    row, and only those are read in full and sorted.
    """
    require_columns(raw_df, LOAN_COLUMNS)
    loans_df = raw_df.selectExpr(
        *LOAN_COLUMNS,
        f"{trim_sql('loan_status')} AS stratum",
        f"pmod(xxhash64({seed:d}, id), {HASH_BUCKETS}) AS cell",
    )
    bucket_keys = ["stratum", "cell"]
    buckets_df = materialize(loans_df.groupBy(*bucket_keys).count())
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("cell")
    )
    sampled_buckets_df = (
        join_null_safe(
            buckets_df, _allocate_stratum_quotas(buckets_df, sample_size), ["stratum"]
        )
        .withColumn("before", cumulative_count - F.col("count"))
        .filter(_contains_sampled_row_sql("before", "before + count"))
    )
    candidates_df = join_null_safe(
        loans_df, broadcast_if_small(sampled_buckets_df), bucket_keys
    )
    sort_keys = (F.xxhash64(F.lit(seed), *LOAN_COLUMNS), *LOAN_COLUMNS)
    return (
        add_row_numbers(candidates_df, sort_keys, by=bucket_keys)
        .filter(_contains_sampled_row_sql("before + row_no - 1", "before + row_no"))
        .select(*LOAN_COLUMNS, "stratum_rows")
    )


def _contains_sampled_row_sql(start: str, end: str) -> str:
    """Return a SQL predicate for whether any stratum position in ``(start, end]`` is sampled."""
    return f"({end}) * quota DIV stratum_rows > ({start}) * quota DIV stratum_rows"


def _allocate_stratum_quotas(buckets_df: DataFrame, sample_size: int) -> DataFrame:
    """Allocate the sample size across strata using the largest remainder method."""
    return (
        buckets_df.groupBy("stratum")
        .agg(F.sum("count").alias("stratum_rows"))
        .selectExpr("*", "sum(stratum_rows) OVER () AS book_rows")
        .selectExpr("*", f"least({sample_size:d}, book_rows) AS seats")
        .selectExpr(
            "*",
            "stratum_rows * seats DIV book_rows AS certain",
            "row_number() OVER (ORDER BY stratum_rows * seats % book_rows DESC, stratum) AS claim",
        )
        .selectExpr(
            "stratum",
            "stratum_rows",
            "certain + int(claim <= seats - sum(certain) OVER ()) AS quota",
        )
    )
