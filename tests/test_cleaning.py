"""Tests for trimming, date parsing and other row-level functions. Malformed text is synthetic."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendgauge.functions.bands import DTI_BANDS, LOAN_SIZE_BANDS
from lendgauge.functions.labels import (
    format_card_currency,
    format_template,
    format_compact_currency,
)
from lendgauge.functions.numbers import round_to_decimal, pct
from lendgauge.functions.reshape import create_single_row_df
from lendgauge.functions.text import WHITE_SPACE, parse_date_sql, text_sql, trim_sql
from lendgauge.operators.cleaning import clean_book
from lendgauge.operators.flags import add_risk_flags
from lendgauge.schema import MissingColumnsError
from tests.comparing import assert_same_rows, evaluate_expression, collect_by_key, rows
from tests.tables import NAN, make_clean_loans_df, make_df, make_loan


def test_trim_matches_python_on_random_text(spark):
    rng = random.Random(1)
    alphabet = [
        *WHITE_SPACE,
        *"aZ!~\x7f\x00é商",
        "\U0001f3e6",
        "\N{ZERO WIDTH SPACE}",
        "à",
        "Å",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(5000)]
    trimmed = evaluate_expression(spark, F.expr(trim_sql("x")), [*texts, None])
    assert trimmed == [*(text.strip(WHITE_SPACE) for text in texts), None]


def test_parses_dates_day_first_and_returns_null_if_invalid(spark):
    expected = {
        "03-04-2021": date(2021, 4, 3),
        "3/4/2021": date(2021, 4, 3),
        "3-04/2021": date(2021, 4, 3),
        "\t2021/04/03\N{NO-BREAK SPACE}": date(2021, 4, 3),
        "29-02-2020": date(2020, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        **dict.fromkeys(
            ("29-02-2021", "04-13-2021", "2021-4-3", "03-04-21", "01-01-0000", "2021")
        ),
        **dict.fromkeys(
            ("", "--", "03-04-20211", "03-04-2021T", "٣-٤-٢٠٢١", "3-4-2021\nx", None)
        ),
    }
    assert evaluate_expression(spark, F.expr(parse_date_sql("x")), expected) == list(
        expected.values()
    )


def test_date_parsing_matches_python_on_random_text(spark):
    def parse_date(text):
        text = text.strip().replace("/", "-")
        day_first = re.fullmatch(r"\d\d?-\d\d?-\d{4}", text)
        if not (day_first or re.fullmatch(r"\d{4}-\d\d-\d\d", text)):
            return None
        parts = [int(part) for part in text.split("-")]
        try:
            return date(*(reversed(parts) if day_first else parts))
        except ValueError:
            return None

    rng = random.Random(2)
    parts = (
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "2020",
        "2021",
        "0001",
        "",
        " 7",
        "+3",
    )
    texts = [rng.choice("--/").join(rng.choices(parts, k=3)) for _ in range(5000)]
    for _ in range(20_000):
        # Fuzz a valid date by replacing a few characters while preserving its length.
        fuzzed_chars = [
            rng.choice((*4 * c, rng.choice("019-/ T+\t\x00é"))) for c in "21-01-2020"
        ]
        texts.append("".join(fuzzed_chars))
    assert evaluate_expression(spark, F.expr(parse_date_sql("x")), texts) == [
        parse_date(text) for text in texts
    ]


def test_strings_round_trip_as_sql_literals(spark):
    texts = [
        "",
        "it's",
        "back\\slash",
        "${spark.master}",
        "__THIS__",
        "two\nlines",
        "商事",
        "--x",
    ]
    assert (
        list(create_single_row_df(spark).selectExpr(*map(text_sql, texts)).first())
        == texts
    )


def test_cleaning_keeps_rows_and_derives_labels(spark):
    dirty_loan = make_loan(2, loan_status="fully paid", issue_date="soon", dti=NAN)
    dirty_loan |= {"emp_length": None, "purpose": " "}
    loans = collect_by_key(
        make_clean_loans_df(
            spark, [make_loan(1, term=" 36 months", emp_length="10+ years"), dirty_loan]
        ),
        "id",
    )
    assert (loans[1].term, loans[1].issue_month_short) == ("36 months", "Mar")
    assert (loans[1].loan_quality, loans[1].emp_length_order) == ("Good Loan", 10)
    assert (loans[2].loan_quality, loans[2].emp_length_order) == ("Unclassified", 99)
    assert (loans[2].issue_year, loans[2].dti, loans[2].purpose) == (None, None, "")


def test_cleaning_is_idempotent(spark, messy_data):
    cleaned_df = clean_book(spark.read.parquet(f"{messy_data}/loans.parquet"))
    assert_same_rows(rows(clean_book(cleaned_df)), rows(cleaned_df))


def test_cleaning_reports_missing_columns_and_preserves_extra_columns(spark):
    raw_df = make_df(spark, "loans", [make_loan()])
    with pytest.raises(MissingColumnsError, match="grade, loan_amount"):
        clean_book(raw_df.drop("loan_amount", "grade"))
    extra_column_df = raw_df.withColumn("sales channel", F.lit(" web"))
    assert clean_book(extra_column_df).first()["sales channel"] == " web"


def test_bands_are_upper_bound_inclusive(spark):
    ratios = {0: "0-10%", 10: "0-10%", 10.01: "10-15%", 100: "25%+"}
    ratios |= dict.fromkeys((-0.01, 101, None))
    assert evaluate_expression(
        spark, DTI_BANDS.of(F.col("x")), ratios, "double"
    ) == list(ratios.values())
    sizes = {0: None, 5000: "<$5K", 5001: "$5-10K", 1_000_000: "$25K+", 1_000_001: None}
    assert evaluate_expression(
        spark, LOAN_SIZE_BANDS.of(F.col("x")), sizes, "int"
    ) == list(sizes.values())


def test_tied_incomes_share_a_quintile_and_leave_others_empty(spark):
    incomes = [10.0, *[50.0] * 8, 90.0, None]
    loans_df = make_clean_loans_df(
        spark,
        [make_loan(id, annual_income=income) for id, income in enumerate(incomes)],
    )
    quintiles = {
        row.annual_income: row.income_quintile
        for row in add_risk_flags(loans_df).collect()
    }
    assert quintiles == {
        10.0: "Q1 (lowest)",
        50.0: "Q1 (lowest)",
        90.0: "Q5 (highest)",
        None: None,
    }


def test_margin_does_not_overflow(spark):
    loans_df = make_clean_loans_df(
        spark, [make_loan(loan_amount=-(2**31), total_payment=2**31 - 1)]
    )
    assert add_risk_flags(loans_df).first().net_margin == 2**32 - 1


def test_rounds_half_away_from_zero(spark):
    pct_col = round_to_decimal(pct("x", F.lit(20_000))).cast("string")
    rounded = evaluate_expression(spark, pct_col, [201, -201, 29], "int")
    assert rounded == ["1.01", "-1.01", "0.15"]


def test_currency_formatting(spark):
    card_labels = {999: "$999", 1005: "$1.01K", 999_999: "$1000.00K"}
    card_labels |= {2_500_000_000: "$2.50B", -5000: "$-5000"}
    assert evaluate_expression(
        spark, format_card_currency("x"), card_labels, "bigint"
    ) == list(card_labels.values())
    compact_labels = {
        1_250_000: "$1.25M",
        -3400: "-$3.4K",
        12.5: "$12.50",
        2_197_903_550: "$2,197.90M",
    }
    assert evaluate_expression(
        spark, format_compact_currency("x"), compact_labels, "double"
    ) == list(compact_labels.values())


def test_format_template_renders_null_as_na(spark):
    assert evaluate_expression(
        spark, format_template("{}% up", "x"), [5, None], "int"
    ) == ["5% up", "n/a% up"]
