"""Tests for how the data quality audit scans a wide loans table."""

import re

from lendgauge.operators import audit
from lendgauge.schema import LOAN_COLUMNS
from lendgauge.sources.tables import read_loans
from tests.comparing import collect_by_key
from tests.tables import make_df, make_loan, write_tables

JIT_METHOD_SIZE_LIMIT = 8000


def test_audit_scans_stay_under_jit_method_size_limit(
    spark, tmp_path, capsys, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    raw_df = read_loans(spark, write_tables(tmp_path, loans=[make_loan()]))
    audit.quality_audit(raw_df).explain("codegen")
    stages = re.findall(
        r"maxMethodCodeSize:(\d+)(.*?)Generated", capsys.readouterr().out, re.S
    )
    scan_method_sizes = [int(size) for size, plan in stages if "Exchange" not in plan]
    assert 0 < max(scan_method_sizes) < JIT_METHOD_SIZE_LIMIT


def test_constant_column_check_uses_normalized_values(spark):
    loans = [
        make_loan(
            1, purpose="car", issue_date="02-01-2021", dti=0.1, grade="A", member_id=1
        ),
        make_loan(
            2, purpose=" car ", issue_date="2021/01/02", dti=float("nan"), member_id=1
        ),
        make_loan(
            3, purpose=None, issue_date="unknown", dti=None, grade="G", member_id=None
        ),
    ]
    checks = collect_by_key(
        audit.quality_audit(make_df(spark, "loans", loans)), "check_name"
    )
    constant_columns = [name for name in LOAN_COLUMNS if name not in ("id", "grade")]
    assert checks["constant_columns_profiling"].observed == len(constant_columns)
    assert (
        f": {', '.join(constant_columns)}."
        in checks["constant_columns_profiling"].message
    )
