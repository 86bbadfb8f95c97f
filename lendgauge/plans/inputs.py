"""Input loaders shared by the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendgauge.functions.text import quoted
from lendgauge.operators.cleaning import (
    clean_book,
    clean_book_with_raw,
    clean_updates,
    add_missing_derived_columns,
)
from lendgauge.operators.rules import DEFAULT_RULES, ColumnRule, read_rules
from lendgauge.sources.tables import Data, DataFolder, has_table, read_loans, read_table


def load_book(spark: SparkSession, data: Data) -> DataFrame:
    """Load the cleaned loan book. If source columns are missing, raise an error listing them."""
    folder = DataFolder.of(data)
    source_df = read_loans(spark, data)
    book = (
        add_missing_derived_columns(source_df)
        if folder.is_clean
        else clean_book(source_df)
    )
    return book.filter(folder.where) if folder.where else book


def load_raw_book(spark: SparkSession, data: Data) -> DataFrame:
    """Load the same loans as :func:`load_book`, keeping their stored columns and values."""
    folder = DataFolder.of(data)
    source_df = read_loans(spark, data)
    if not folder.where:
        return source_df
    if folder.is_clean:
        return (
            add_missing_derived_columns(source_df)
            .filter(folder.where)
            .select(*map(quoted, source_df.columns))
        )
    return clean_book_with_raw(source_df).filter(folder.where).select("_raw.*")


def load_updates(spark: SparkSession, data: Data) -> DataFrame:
    """Load and clean the servicing feed."""
    return clean_updates(read_table(spark, data, "loan_updates"))


def load_rules(spark: SparkSession, data: Data) -> Sequence[ColumnRule]:
    """Load the data folder's column rules, falling back to the defaults if the table is missing."""
    if not has_table(spark, data, "column_rules"):
        return DEFAULT_RULES
    return read_rules(read_table(spark, data, "column_rules"))
