"""Parse and validate CSV extracts provided as ``file_id, line_no, line_text`` rows.

Column order can differ between files. Headers are parsed into a lookup of field positions and
joined to the lines, so each line can be validated independently. One large file therefore
parallelizes as well as many small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.functions.csv_fields import parse_plain_number_sql, split_fields_sql
from lendgauge.functions.numbers import total
from lendgauge.functions.reshape import with_columns_no_pushdown
from lendgauge.functions.text import clean_column_sql, list_sql
from lendgauge.schema import LOAN_COLUMNS, LOAN_TYPES, NUMERIC_COLUMNS

LOADED = "loaded"
# Sort key for deduplication: the record with the highest key is kept for each loan.
PRECEDENCE_COLUMNS = ("extract_date", "file_id", "line_no")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_IS_DATA_LINE_SQL = "line_no > 1 AND line_text != ''"
_NUMERIC_NULL_COUNT_SQL = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_COLUMNS)
_CONTROL_TOTAL_COLUMNS = {
    "declared_rows": "row_count",
    "declared_funded": "funded",
    "declared_received": "received",
}


def file_layouts(lines: DataFrame) -> DataFrame:
    """Parse each header into ``column_count`` and the 1-based ``positions`` of the loan columns.

    Columns missing from the header have position 0. Files without a header are omitted.
    """
    header_sql = split_fields_sql(f"ltrim('{_BYTE_ORDER_MARK}', line_text)")
    return (
        lines.filter("line_no = 1 AND line_text != ''")
        .selectExpr("file_id", f"{header_sql} AS names")
        .selectExpr(
            "file_id",
            "size(names) AS column_count",
            f"transform(array({list_sql(LOAN_COLUMNS)}), name -> int(array_position(names, name)))"
            " AS positions",
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``verdict`` and 24 typed fields, valid only for ``loaded`` lines.

    Headers and empty lines have a null ``verdict``. Header rows carry their file's layout.
    Parsing is expensive, so persist the result if it feeds more than one table.
    """
    typed_df = _parse_typed_fields(
        LookupTable(file_layouts(lines), "file_id").attach_to(lines, "left")
    )
    return typed_df.select(
        *lines.columns,
        *LOAN_COLUMNS,
        F.when(F.expr(_IS_DATA_LINE_SQL), _line_status()).alias("verdict"),
        F.expr(f"{_IS_DATA_LINE_SQL} AS is_data"),
        F.expr(f"{_IS_DATA_LINE_SQL} AND field_count = column_count AS is_whole"),
        "column_count",
        F.expr("if(line_no = 1, positions, NULL) AS positions"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines from :func:`parse_lines`, keeping ``line_text`` only if rejected."""
    data_lines = (
        parse_lines(lines)
        .filter("is_data")
        .select(*lines.columns, *LOAN_COLUMNS, "verdict")
    )
    return data_lines.withColumn(
        "line_text", F.expr(f"if(verdict = '{LOADED}', NULL, line_text)")
    )


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's layout, status, missing columns, bad line count and first bad line."""
    layouts = parsed_lines.filter("line_no = 1").select(
        "file_id", "column_count", "positions"
    )
    is_rejected = F.col("verdict") != LOADED
    missing_columns_sql = f"filter(array({list_sql(LOAN_COLUMNS)}), (name, i) -> coalesce(positions[i], 0) = 0)"
    status = (
        F.when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("bad_lines") > 0, "bad_lines")
        .otherwise(LOADED)
    )
    return (
        parsed_lines.groupBy("file_id")
        .agg(
            F.count_if(is_rejected).alias("bad_lines"),
            F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_line"),
        )
        .join(layouts, "file_id", "left")
        .withColumn("missing_columns", F.expr(missing_columns_sql))
        .withColumn("status", status)
    )


def get_accepted_file_loans(
    parsed_lines: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Return typed loans, with source file and line, from files that pass :func:`validate_files`."""
    accepted_files = LookupTable(
        validated_files.filter(F.col("status") == LOADED).select("file_id"), "file_id"
    )
    loans = accepted_files.attach_to(parsed_lines.filter("is_data"), "semi")
    return loans.select(*LOAN_COLUMNS, "file_id", "line_no")


def parse_valid_loans(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse the valid lines of files in ``manifest``, adding ``extract_date`` and ``received_at``."""
    file_dates = manifest.select("file_id", "extract_date", "received_at")
    layouts = LookupTable(file_layouts(lines).join(file_dates, "file_id"), "file_id")
    typed_df = _parse_typed_fields(layouts.attach_to(lines.filter(_IS_DATA_LINE_SQL)))
    valid_df = with_columns_no_pushdown(typed_df, verdict=_line_status()).filter(
        F.col("verdict") == LOADED
    )
    return valid_df.select(*PRECEDENCE_COLUMNS, "received_at", *LOAN_COLUMNS)


def get_latest_loans(loans: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate :func:`parse_valid_loans` output by id, keeping the highest-precedence record."""
    record = F.struct(*PRECEDENCE_COLUMNS, *LOAN_COLUMNS, *extra_cols)
    latest_df = loans.groupBy("id").agg(F.max(record).alias("newest"))
    return latest_df.select(
        *(
            f"newest.{name}"
            for name in (*LOAN_COLUMNS, *PRECEDENCE_COLUMNS, *extra_cols)
        )
    )


def get_loans_to_upsert(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming loans that are new or take precedence over the existing record."""
    existing_versions = existing_df.select(
        "id", F.struct(*PRECEDENCE_COLUMNS).alias("_stored")
    )
    is_newer = F.col("_stored").isNull() | (
        F.struct(*PRECEDENCE_COLUMNS) > F.col("_stored")
    )
    return (
        incoming_df.join(existing_versions, "id", "left")
        .filter(is_newer)
        .drop("_stored")
    )


def file_fingerprints(parsed_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile each file's counts and amounts against the control totals in ``manifest``."""
    actual_totals = parsed_lines.groupBy("file_id").agg(
        F.coalesce(F.max("column_count"), F.lit(0)).alias("column_count"),
        F.count_if("is_data").alias("row_count"),
        total("loan_amount", F.col("is_whole")).alias("funded"),
        total("total_payment", F.col("is_whole")).alias("received"),
    )
    totals_match_sql = " AND ".join(
        f"coalesce({declared_col} = {actual_col}, true)"
        for declared_col, actual_col in _CONTROL_TOTAL_COLUMNS.items()
    )
    status = (
        F.when(F.col("row_count").isNull(), "missing")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(
            F.expr(f"column_count = {len(LOAN_COLUMNS)} AND {totals_match_sql}"),
            "verified",
        )
        .otherwise("mismatch")
    )
    declared_totals = manifest.select(
        "file_id", *_CONTROL_TOTAL_COLUMNS, F.lit(True).alias("is_listed")
    )
    return actual_totals.join(declared_totals, "file_id", "full").select(
        *actual_totals.columns, status.alias("verdict")
    )


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and extract raw loan fields by ``positions``; empty fields become null."""
    field_exprs = (
        f"get(fields, positions[{index}] - 1)" for index in range(len(LOAN_COLUMNS))
    )
    aliased_exprs = (
        f"if(octet_length({field}) > 0, {field}, NULL) AS {name}"
        for field, name in zip(field_exprs, LOAN_COLUMNS, strict=True)
    )
    split_df = lines.selectExpr("*", f"{split_fields_sql('line_text')} AS fields")
    return split_df.selectExpr(
        *lines.columns, "size(fields) AS field_count", *aliased_exprs
    )


def _cast_loan_columns(lines: DataFrame) -> DataFrame:
    """Clean each raw loan column and cast it to its schema type."""
    passthrough_cols = [name for name in lines.columns if name not in LOAN_TYPES]
    cast_exprs = (
        (
            parse_plain_number_sql(name, data_type)
            if name in NUMERIC_COLUMNS
            else clean_column_sql(name, "string", data_type)
        )
        for name, data_type in LOAN_TYPES.items()
    )
    aliased_exprs = (
        f"{sql} AS {name}" for sql, name in zip(cast_exprs, LOAN_COLUMNS, strict=True)
    )
    return lines.selectExpr(*passthrough_cols, *aliased_exprs)


def _parse_typed_fields(lines: DataFrame) -> DataFrame:
    """Parse lines joined to their layout, adding pre-cast null checks for :func:`_line_status`."""
    null_check_exprs = (
        f"{_NUMERIC_NULL_COUNT_SQL} AS _empty",
        "id IS NULL AS _lacks_id",
    )
    return _cast_loan_columns(
        _with_raw_fields(lines).selectExpr("*", *null_check_exprs)
    )


def _line_status() -> Column:
    """Return a line's validation status. A non-empty number is invalid if it casts to null."""
    return (
        F.when(
            F.expr("coalesce(array_contains(positions, 0), true)"), "missing_columns"
        )
        .when(F.expr("field_count != column_count"), "field_count")
        .when(F.col("_lacks_id"), "no_id")
        .when(F.expr(f"{_NUMERIC_NULL_COUNT_SQL} > _empty"), "bad_number")
        .otherwise(LOADED)
    )
