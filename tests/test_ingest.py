"""Tests for CSV and database ingestion, and for tables and views derived from the loan book.

The malformed lines and numbers are synthetic test data.
"""

import csv
import random
import uuid

import pytest
from pyspark.sql import functions as F

from lendgauge.functions.csv_fields import parse_plain_number_sql, split_fields_sql
from lendgauge.operators import views
from lendgauge.operators.cleaning import clean_book
from lendgauge.operators.details import detail_columns
from lendgauge.schema import LOAN_COLUMNS, MissingColumnsError
from lendgauge.sources.csv import read_lines, read_loans_csv
from tests.comparing import assert_same_rows, evaluate_expression, rows
from tests.tables import BYTE_ORDER_MARK, make_clean_loans_df, csv_line, make_loan

LOANS = [
    make_loan(1, emp_title='Ore, "North" 商事', term=" 60 months"),
    make_loan(2, emp_title=None, issue_date="2021/01/02"),
    make_loan(90, purpose=" ", total_acc=None),
]


def write_csv(path, *lines, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def test_split_fields_matches_stdlib_csv_on_random_lines(spark):
    rng = random.Random(6)
    lines = [
        "".join(rng.choices('a é,,""\\', k=rng.randrange(1, 12))) for _ in range(5000)
    ]
    lines.append('1,"' + 'long ""text"", ' * 8000 + '",2')
    fields = evaluate_expression(spark, F.expr(split_fields_sql("x")), lines)
    assert fields == [next(csv.reader([line])) for line in lines]


def test_parses_only_plain_numbers(spark):
    invalid_integers = ("2147483648", "7.0", "+7", " 7", "7\n", "-", "٧")
    int_cases = {"-7": -7, "007": 7, **dict.fromkeys(invalid_integers)}
    assert evaluate_expression(
        spark, F.expr(parse_plain_number_sql("x", "int")), int_cases
    ) == [*int_cases.values()]
    double_cases = {
        "0.25": 0.25,
        "3": 3.0,
        **dict.fromkeys((".5", "5.", "1e3", "NaN", "1D", "9" * 400)),
    }
    assert evaluate_expression(
        spark, F.expr(parse_plain_number_sql("x", "double")), double_cases
    ) == [*double_cases.values()]


def test_csv_loans_match_equivalent_parquet_rows(spark, tmp_path):
    columns = ["channel", *reversed(LOAN_COLUMNS)]
    lines = [
        BYTE_ORDER_MARK + ",".join(columns),
        *(csv_line(row, columns) for row in LOANS),
    ]
    csv_df = clean_book(read_loans_csv(spark, write_csv(tmp_path / "book.csv", *lines)))
    expected_df = make_clean_loans_df(spark, LOANS)
    assert_same_rows(rows(csv_df.select(*expected_df.columns)), rows(expected_df))
    with pytest.raises(MissingColumnsError, match="address_state"):
        read_loans_csv(spark, write_csv(tmp_path / "short.csv", "id,grade", "1,A"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    set_conf("spark.sql.files.openCostInBytes", "0")
    for name, line_count in (("a.csv", 3000), ("deep/b.csv", 40)):
        write_csv(tmp_path / name, *map(str, range(1, line_count + 1)), ending="\r\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 5
    assert sorted(
        row["count"] for row in lines_df.groupBy("file_id").count().collect()
    ) == [40, 3000]
    assert lines_df.filter("string(line_no) != line_text").count() == 0
