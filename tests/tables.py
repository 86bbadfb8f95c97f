"""Test data builders. All rows, including the malformed ones, are synthetic."""

import csv
import io
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendgauge import schema
from lendgauge.operators.cleaning import clean_book
from lendgauge.operators.rules import DEFAULT_RULES
from lendgauge.operators.slicers import SLICER_COLUMNS

TABLE_TYPES = {
    "loans": schema.RAW_LOAN_TYPES,
    "loan_updates": schema.UPDATE_TYPES,
    "loan_applications": schema.APPLICATION_TYPES,
    "extract_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "extract_files": {
        "file_id": "bigint",
        "file_name": "string",
        "extract_date": "date",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(
            ("declared_rows", "declared_funded", "declared_received"), "bigint"
        ),
    },
    "slicer_selections": {
        "selection_id": "bigint",
        "measure_name": "string",
        **{f"{name}_in": "array<string>" for name in SLICER_COLUMNS},
        "issued_from": "date",
        "issued_to": "date",
    },
    "stress_scenarios": {
        "scenario_id": "bigint",
        "default_shock_pct": "int",
        "recovery_haircut_pct": "int",
        "excluded_grades": "array<string>",
    },
    "column_rules": {
        "column_name": "string",
        "is_required": "boolean",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
    },
}
HEADER = ",".join(schema.LOAN_COLUMNS)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_loan(id=1, **overrides):
    """Build a raw loan record that passes every data quality check."""
    return {
        "id": id,
        "address_state": "NY",
        "application_type": "INDIVIDUAL",
        "emp_length": "3 years",
        "emp_title": "Quenby Mills",
        "grade": "B",
        "home_ownership": "RENT",
        "issue_date": "15-03-2021",
        "last_credit_pull_date": "01-04-2023",
        "last_payment_date": "15-03-2023",
        "loan_status": "Fully Paid",
        "next_payment_date": None,
        "member_id": 900,
        "purpose": "car",
        "sub_grade": "B2",
        "term": "36 months",
        "verification_status": "Verified",
        "annual_income": 50_000.0,
        "dti": 0.12,
        "installment": 33.5,
        "int_rate": 0.1,
        "loan_amount": 1000,
        "total_acc": 9,
        "total_payment": 1200,
    } | overrides


def make_cohort(size, num_defaults=0, **overrides):
    """Build ``size`` loans of 1,000 each; defaulted loans repay 400 and the rest 1,200."""
    defaulted_loan = make_loan(loan_status="Charged Off", total_payment=400) | overrides
    return [defaulted_loan] * num_defaults + [make_loan(**overrides)] * (
        size - num_defaults
    )


def update(update_id, loan_id, effective, received=None, **fields):
    """Build a loan servicing update. Timestamps are passed as ISO 8601 strings."""
    return {
        "update_id": update_id,
        "loan_id": loan_id,
        "effective_at": datetime.fromisoformat(effective),
        "received_at": datetime.fromisoformat(received or effective),
        **fields,
    }


def make_application(application_id, submitted="2022-02-01", **overrides):
    """Build a loan application with the feature values from :func:`make_loan`."""
    features = {
        name: value
        for name, value in make_loan().items()
        if name in schema.APPLICATION_TYPES
    }
    metadata = {
        "application_id": application_id,
        "submitted_at": datetime.fromisoformat(submitted),
    }
    return metadata | features | overrides


def csv_line(row, columns=schema.LOAN_COLUMNS):
    """Serialize a row as one CSV line, using the standard library's quoting."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([row.get(name) for name in columns])
    return buffer.getvalue()


def make_extract_lines(file_id, *lines, start=1):
    """Build the ``extract_lines`` rows for one file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start)
    ]


def make_manifest(file_id, extracted, received=None, **control_totals):
    """Build an extract file's manifest record. Dates are passed as ISO 8601 strings."""
    return {
        "file_id": file_id,
        "file_name": f"branch/{file_id}.csv",
        "extract_date": date.fromisoformat(extracted),
        "received_at": datetime.fromisoformat(received or extracted),
        **control_totals,
    }


def make_arrow_table(table_name, rows):
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in TABLE_TYPES[table_name].items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema.to_ddl(TABLE_TYPES[table_name])
    )


def make_clean_loans_df(spark, loans):
    """Create a cleaned DataFrame from raw loan records."""
    return clean_book(make_df(spark, "loans", loans))


def write_tables(data_dir, files=1, **tables):
    """Append rows to the tables in ``data_dir`` as new Parquet files and return its path."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            path = table_dir / f"part-{part}-{uuid.uuid4().hex}.parquet"
            pq.write_table(make_arrow_table(name, rows[part::files]), path)
    return str(data_dir)


def generate_dirty_tables(seed, loans=2400):
    """Generate all input tables with far more nulls, padding, ties and duplicates than real data."""
    rng = random.Random(seed)
    loan_rows = [
        _generate_dirty_loan(rng, 1 if i % 3 == 0 else i) for i in range(loans)
    ]
    applications = [
        _generate_dirty_loan(rng, 0)
        | {
            "application_id": i,
            "submitted_at": _generate_timestamp(rng, datetime(2021, 12, 20), 40),
        }
        for i in range(300)
    ]
    updates = [_generate_dirty_update(rng, i) for i in range(1500)]
    lines = [
        line for file_id in range(1, 25) for line in _generate_dirty_file(rng, file_id)
    ]
    return {
        "loans": _add_duplicates(rng, loan_rows),
        "loan_updates": _add_duplicates(rng, updates),
        "loan_applications": _add_duplicates(rng, applications),
        "extract_lines": rng.sample(lines, len(lines)),
        "extract_files": [
            _generate_dirty_manifest(rng, file_id) for file_id in range(2, 28)
        ],
        "slicer_selections": [_generate_dirty_selection(rng, i) for i in range(70)],
        "stress_scenarios": [_generate_dirty_scenario(rng, i) for i in range(8)],
        "column_rules": [vars(rule) for rule in DEFAULT_RULES],
    }


_DOMAINS = {
    "address_state": ("NY", "CA", "TX", "OH", "WA", "FL", "VT"),
    "application_type": ("INDIVIDUAL",),
    "emp_length": schema.EMP_LENGTHS,
    "emp_title": (
        *("Self-employed", 'Ore, "North"', "Éclair"),
        *("商事", "\U0001f3e6 Bank", "Ｚed", "a  b"),
    ),
    "grade": schema.GRADES,
    "home_ownership": schema.HOME_OWNERSHIPS,
    "loan_status": (*schema.KNOWN_STATUSES, "Fully Paid", "Late"),
    "purpose": (
        "car",
        "small business",
        "Debt consolidation",
        "it's \\ ${odd} __THIS__",
    ),
    "sub_grade": schema.SUB_GRADES[::4],
    "term": (" 36 months", " 60 months"),
    "verification_status": schema.VERIFICATION_STATUSES,
}
_WHITESPACE_PADDING = (
    " ",
    "  ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE} ",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
)
_INVALID_DATES = (
    "",
    "soon",
    "31-02-2021",
    "14-03-21",
    "2021-3-4",
    "00-00-0000",
    "1-1-2021 x",
)
_EDGE_CASE_NUMBERS = (
    "13.4%",
    "12,500",
    "99999999999",
    " 7",
    "+7",
    "1e3",
    ".5",
    "7.",
    "7.5",
)


def _maybe_inject_edge_case(rng, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else value


def _generate_dirty_text(rng, column):
    text = rng.choice(_DOMAINS[column])
    pad = rng.choice(_WHITESPACE_PADDING)
    return _maybe_inject_edge_case(
        rng, text, None, None, "", pad, pad + text, text + pad, text.lower()
    )


def _generate_dirty_date(rng):
    day = date(2020, 10, 20) + timedelta(days=rng.randrange(460))
    if (day.year, day.month) == (2021, 5):
        day = day.replace(month=7)
    unpadded = f"{day.day}-{day.month}-{day.year}"
    format_variants = (f"{day:%d/%m/%Y}", f"{day}", unpadded, f"\t{day:%Y/%m/%d} ")
    return _maybe_inject_edge_case(
        rng, f"{day:%d-%m-%Y}", None, rng.choice(_INVALID_DATES), *format_variants
    )


def _generate_dirty_loan(rng, id):
    amount = rng.randrange(500, 30_000, 500)
    return {
        "id": id,
        **{name: _generate_dirty_text(rng, name) for name in schema.TEXT_COLUMNS},
        **{name: _generate_dirty_date(rng) for name in schema.DATE_COLUMNS},
        "member_id": _maybe_inject_edge_case(rng, 5000 + id, None),
        "annual_income": _maybe_inject_edge_case(
            rng,
            rng.choice((60_000.0, round(rng.uniform(9e3, 2e5), 2))),
            *(None, NAN, 0.0, -1.0, 5e7),
        ),
        "dti": _maybe_inject_edge_case(
            rng, rng.randrange(36) / 100, None, NAN, -0.0001, 1.0, 1.2, 18.5
        ),
        "installment": _maybe_inject_edge_case(
            rng, round(rng.uniform(20, 900), 2), None, NAN, -3.5
        ),
        "int_rate": _maybe_inject_edge_case(
            rng, rng.randrange(50, 250) / 1000, None, NAN, 0.0, 1.0, 13.5
        ),
        "loan_amount": _maybe_inject_edge_case(rng, amount, None, 0, -500, 150_000),
        "total_acc": _maybe_inject_edge_case(rng, rng.randrange(1, 60), None, 0, 999),
        "total_payment": _maybe_inject_edge_case(
            rng, int(amount * rng.uniform(0.5, 1.9)), None, 0, -7
        ),
    }


def _generate_timestamp(rng, start, days):
    return start + timedelta(
        days=rng.randrange(days), microseconds=rng.choice((0, 0, -1, 1))
    )


def _generate_dirty_update(rng, update_id):
    effective_at = _generate_timestamp(rng, datetime(2021, 1, 1), 700)
    delay = rng.choice((0, -1.5, 86_400, 86_400.000001, rng.uniform(0, 5e6)))
    return {
        "update_id": update_id,
        "loan_id": rng.choice((1, rng.randrange(300), rng.randrange(300))),
        "effective_at": effective_at,
        "received_at": effective_at + timedelta(seconds=delay),
        "loan_status": rng.choice(
            (None, *[_generate_dirty_text(rng, "loan_status")] * 2)
        ),
        "grade": rng.choice((None, _generate_dirty_text(rng, "grade"))),
        "total_payment": rng.choice((None, rng.randrange(-5, 9000), 2**31 - 1)),
    }


def _generate_dirty_file(rng, file_id):
    columns = list(schema.LOAN_COLUMNS)
    if file_id % 4 == 0:
        columns = rng.sample([*columns, "channel"], len(columns) + 1)
    if file_id % 11 == 0:
        columns.remove("total_payment")
    header = ",".join(columns)
    lines = []
    for _ in range(200 if file_id == 3 else rng.randrange(25)):
        row = _generate_dirty_loan(rng, rng.randrange(250))
        row = {name: None if value is NAN else value for name, value in row.items()}
        line = csv_line(row, columns)
        if file_id % 3 == 0:
            edge_case = rng.choice(_EDGE_CASE_NUMBERS)
            corrupted = csv_line(
                row | {rng.choice(schema.NUMERIC_COLUMNS): edge_case}, columns
            )
            missing_id = csv_line(row | {"id": None}, columns)
            line = _maybe_inject_edge_case(
                rng,
                line,
                corrupted,
                corrupted,
                missing_id,
                line + ",",
                "1,2",
                " ",
                header,
            )
        lines += _maybe_inject_edge_case(rng, [line], [line, line], [line, ""])
    if file_id == 10:
        return make_extract_lines(file_id, "", *lines, start=2)
    return make_extract_lines(
        file_id, (BYTE_ORDER_MARK if file_id % 2 else "") + header, *lines
    )


def _generate_dirty_manifest(rng, file_id):
    extracted, received = (f"2021-01-0{rng.randrange(1, 6)}" for _ in range(2))
    return make_manifest(
        file_id, extracted, received, declared_rows=rng.choice((None, None, 12))
    )


def _generate_dirty_selection(rng, selection_id):
    def generate_filter_values(column):
        values = [value.strip() for value in rng.choices(_DOMAINS[column], k=3)]
        return rng.choice(
            (*[None] * 9, [], values, values, [*values, None], [None], ["", "nil"])
        )

    def generate_date_bound():
        return rng.choice(
            (None, None, date(2020, 11, 1) + timedelta(days=rng.randrange(420)))
        )

    measures = (None, "Yield", "Total Funded Amount", "Total Amount Received")
    return {
        "selection_id": selection_id,
        "measure_name": rng.choice(measures),
        **{f"{column}_in": generate_filter_values(column) for column in SLICER_COLUMNS},
        "issued_from": generate_date_bound(),
        "issued_to": generate_date_bound(),
    }


def _generate_dirty_scenario(rng, scenario_id):
    return {
        "scenario_id": scenario_id,
        "default_shock_pct": rng.choice((None, 0, 29, 115)),
        "recovery_haircut_pct": rng.choice((None, 35, 100)),
        "excluded_grades": rng.choice(
            (None, [], ["G", "G", None], list(schema.GRADES))
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 20)
    return rng.sample(rows, len(rows))
