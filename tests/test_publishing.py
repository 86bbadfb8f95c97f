"""Tests for quality-gated publishing and the star schema. The invalid deliveries are synthetic."""

import pytest

from lendgauge import __version__
from lendgauge.operators import star
from lendgauge.plans import publishing
from lendgauge.plans.inputs import load_book
from lendgauge.schema import LOAN_COLUMNS
from lendgauge.sources.output import Output
from tests.comparing import assert_same_rows, collect_by_key, rows
from tests.interrupting import crash_on_write
from tests.tables import (
    HEADER,
    csv_line,
    make_extract_lines,
    make_loan,
    make_manifest,
    write_tables,
)


def make_delivery(file_id, *loans):
    return make_extract_lines(file_id, HEADER, *map(csv_line, loans))


def test_publishes_only_valid_deliveries_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    charged_off_fields = {"loan_status": "Charged Off", "total_payment": 400}
    lines = [
        *make_delivery(1, make_loan(1), make_loan(2)),
        *make_delivery(3, make_loan(3)),
        *make_delivery(4, make_loan(3, int_rate="13.4%")),
        *make_delivery(5, make_loan(3, grade="H"), make_loan(3)),
        *make_delivery(
            6, make_loan(2, **charged_off_fields), make_loan(3, loan_amount=500)
        ),
        *make_delivery(7, make_loan(2, loan_amount=9000), make_loan(4)),
        *make_delivery(8),
    ]
    manifests = [
        make_manifest(file_id, f"2021-01-0{file_id}") for file_id in range(1, 9)
    ]
    manifests[2]["declared_funded"] = 999
    manifests[6] = make_manifest(7, "2020-12-01", "2021-01-07")

    def run():
        return publishing.publish_gated_extracts(spark, str(data_dir), output_dir)

    write_tables(data_dir, extract_lines=lines, extract_files=manifests[:5])
    crash_on_write(monkeypatch, run, "run_history", after_writing=True)
    write_tables(data_dir, extract_files=manifests[5:])
    assert list(map(tuple, run().collect())) == [
        (1, 1, "published", None, 2, 0, 2, 0, 2000, 2400),
        (2, 2, "missing", None, 0, 0, 2, 0, 2000, 2400),
        (3, 3, "mismatch", None, 0, 0, 2, 0, 2000, 2400),
        (4, 4, "malformed", None, 0, 0, 2, 0, 2000, 2400),
        (
            5,
            5,
            "gate_failed",
            "categorical_domains,unique_loan_ids",
            0,
            0,
            2,
            0,
            2000,
            2400,
        ),
        (6, 6, "published", None, 1, 1, 3, 1, 2500, 2800),
        (7, 7, "published", None, 1, 0, 4, 1, 3500, 4000),
        (8, 8, "published", None, 0, 0, 4, 1, 3500, 4000),
    ]
    assert run().count() == 8

    loans_by_id = collect_by_key(
        publishing.published_book(Output(spark, output_dir)).read(), "id"
    )
    assert {loan_id: row.run_no for loan_id, row in loans_by_id.items()} == {
        1: 1,
        2: 6,
        3: 6,
        4: 7,
    }
    assert (
        loans_by_id[1].file_checksum
        != loans_by_id[2].file_checksum
        == loans_by_id[3].file_checksum
    )
    assert {row.code_version for row in loans_by_id.values()} == {__version__}
    kpis = collect_by_key(Output(spark, output_dir).read("summary_kpis"), "kpi")
    assert kpis["Total Funded Amount"].total == 3500


@pytest.mark.usefixtures("as_if_huge")
def test_star_schema_is_lossless_with_one_key_per_dimension_row(
    spark, messy_data, tmp_path
):
    joined_df = publishing.build_star_schema(spark, messy_data, tmp_path)
    flat_df = joined_df.drop(*star.KEYS.values())
    joined_rows = joined_df.collect()
    assert_same_rows(
        rows(flat_df), rows(load_book(spark, messy_data).select(*flat_df.columns))
    )
    assert {*flat_df.columns, *Output(spark, tmp_path).read("fact_loan").columns} > set(
        LOAN_COLUMNS
    )
    for name, columns in star.DIMENSIONS.items():
        key_pairs = {
            (row[star.KEYS[name]], tuple(row[column] for column in columns))
            for row in joined_rows
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )


def test_surrogate_keys_are_stable_across_rebuilds(spark, tmp_path):
    def build_state_keys(*states):
        loans = [make_loan(address_state=state) for state in states]
        data_dir = write_tables(tmp_path / f"data{len(states)}", loans=loans)
        joined_df = publishing.build_star_schema(spark, data_dir, tmp_path / "out")
        return {row.address_state: row.geography_key for row in joined_df.collect()}

    assert build_state_keys("TX", None, "NY") == {None: 1, "NY": 2, "TX": 3}
    assert build_state_keys("", "AK", None, " TX") == {None: 1, "TX": 3, "": 4, "AK": 5}
    assert Output(spark, tmp_path / "out").read("dim_geography").count() == 4


@pytest.mark.parametrize("keys", ["array(2L)", "array(1L, 1L)"])
def test_missing_or_duplicate_dimension_key_raises_error(spark, keys):
    fact_df = spark.sql("SELECT 1L AS date_key")
    with pytest.raises(RuntimeError, match="date key 1"):
        star.validate_referential_integrity(
            fact_df, {"date": spark.sql(f"SELECT explode({keys}) AS date_key")}
        )
