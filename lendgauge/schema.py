"""Schemas and categorical values for the loan book and its feeds."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The 24 loan columns in source order, with their types after cleaning.
LOAN_TYPES = {
    "id": "bigint",
    "address_state": "string",
    "application_type": "string",
    "emp_length": "string",
    "emp_title": "string",
    "grade": "string",
    "home_ownership": "string",
    "issue_date": "date",
    "last_credit_pull_date": "date",
    "last_payment_date": "date",
    "loan_status": "string",
    "next_payment_date": "date",
    "member_id": "bigint",
    "purpose": "string",
    "sub_grade": "string",
    "term": "string",
    "verification_status": "string",
    "annual_income": "double",
    "dti": "double",
    "installment": "double",
    "int_rate": "double",
    "loan_amount": "int",
    "total_acc": "int",
    "total_payment": "int",
}
LOAN_COLUMNS = tuple(LOAN_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in LOAN_TYPES.items() if dtype == "string")
DATE_COLUMNS = tuple(name for name, dtype in LOAN_TYPES.items() if dtype == "date")
NUMERIC_COLUMNS = tuple(
    name for name in LOAN_TYPES if name not in TEXT_COLUMNS + DATE_COLUMNS
)
MEASURE_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in ("id", "member_id")
)

# Dates arrive from source systems as strings.
RAW_LOAN_TYPES = LOAN_TYPES | dict.fromkeys(DATE_COLUMNS, "string")

UPDATE_TYPES = {
    "update_id": "bigint",
    "loan_id": "bigint",
    "effective_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "loan_status": "string",
    "grade": "string",
    "total_payment": "int",
}

APPLICATION_TYPES = {
    "application_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "address_state": "string",
    "grade": "string",
    "home_ownership": "string",
    "purpose": "string",
    "term": "string",
    "verification_status": "string",
    "annual_income": "double",
    "dti": "double",
    "installment": "double",
    "int_rate": "double",
    "loan_amount": "int",
}

# Loan statuses and their quality classes.
FULLY_PAID = "Fully Paid"
CURRENT = "Current"
CHARGED_OFF = "Charged Off"
GOOD_STATUSES = (FULLY_PAID, CURRENT)
BAD_STATUSES = (CHARGED_OFF,)
CLOSED_STATUSES = (FULLY_PAID, CHARGED_OFF)
KNOWN_STATUSES = GOOD_STATUSES + BAD_STATUSES

# Allowed values of the categorical columns, each in its natural order.
SHORT_TERM = "36 months"
LONG_TERM = "60 months"
TERMS = (SHORT_TERM, LONG_TERM)
GRADES = ("A", "B", "C", "D", "E", "F", "G")
SUB_GRADES = tuple(f"{grade}{level}" for grade in GRADES for level in range(1, 6))
EMP_LENGTHS = (
    "< 1 year",
    "1 year",
    *(f"{years} years" for years in range(2, 10)),
    "10+ years",
)
HOME_OWNERSHIPS = ("RENT", "MORTGAGE", "OWN", "OTHER", "NONE")
VERIFICATION_STATUSES = ("Not Verified", "Source Verified", "Verified")
APPLICATION_KINDS = ("INDIVIDUAL", "JOINT")
SMALL_BUSINESS = "small business"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = tuple(columns)
        super().__init__(f"missing columns: {', '.join(self.columns)}")


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in columns if name not in existing_columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    if missing := find_missing_columns(df, columns):
        raise MissingColumnsError(missing)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
