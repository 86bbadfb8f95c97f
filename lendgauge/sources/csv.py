"""CSV readers for loan books and source extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_presorted_row_numbers
from lendgauge.schema import LOAN_COLUMNS, LOAN_TYPES, NUMERIC_COLUMNS, require_columns
from lendgauge.sources import files

# RFC 4180 with a header row. Whitespace is preserved and left to the cleaning step.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is read as null. A sentinel nullValue keeps a quoted "" as an empty string.
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": "\0"}


def read_loans_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a raw loan book from CSV files with the same header; malformed numbers become null.

    Columns are matched by name and extra columns are kept. ``multi_line`` allows line breaks inside
    fields, but makes the files non-splittable. For extracts that may be structurally malformed,
    use :func:`read_lines` and the extract loaders instead.
    """
    reader = spark.read.options(
        **READ_OPTIONS, enforceSchema=False, multiLine=multi_line
    )
    raw_df = reader.csv(files.require_path(spark, path))
    require_columns(raw_df, LOAN_COLUMNS)
    return raw_df.withColumns(
        {name: F.col(name).try_cast(LOAN_TYPES[name]) for name in NUMERIC_COLUMNS}
    )


def count_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each CSV file's ``file_name`` and ``row_count`` (header excluded), for any schema."""
    reader = spark.read.options(**READ_OPTIONS).schema("first_field string")
    records_df = reader.csv(list(paths), header=False, multiLine=True)
    return records_df.groupBy("_metadata.file_name").agg(
        (F.count("*") - 1).alias("row_count")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files under ``path`` as ``file_id, file_name, line_no, line_text``.

    Large files are read in parallel splits. ``file_id`` is a hash of the file's full path.
    """
    lines_df = spark.read.text(
        files.require_path(spark, path), recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
    return add_presorted_row_numbers(
        lines_df, "split_start", by=["file_id"]
    ).selectExpr("file_id", "file_name", "row_no AS line_no", "line_text")
