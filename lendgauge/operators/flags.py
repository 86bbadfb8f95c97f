"""Per-loan outcome flags and bands used in risk reporting."""

import math
from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.quantiles import exact_quantiles
from lendgauge.functions.bands import DTI_BANDS, LOAN_SIZE_BANDS, QUINTILE_LABELS, Bands
from lendgauge.functions.text import list_sql
from lendgauge.operators.cleaning import with_sql_columns
from lendgauge.schema import (
    CHARGED_OFF,
    CLOSED_STATUSES,
    MissingColumnsError,
    find_missing_columns,
)

IS_CHARGED_OFF_SQL = f"loan_status <=> '{CHARGED_OFF}'"
NET_MARGIN_SQL = "CAST(total_payment AS BIGINT) - loan_amount"
OUTCOME_SQL = {
    "is_charged_off": f"if({IS_CHARGED_OFF_SQL}, 1, 0)",
    "is_closed": f"if(loan_status IN ({list_sql(CLOSED_STATUSES)}), 1, 0)",
    "net_margin": NET_MARGIN_SQL,
}


def income_quintile_bands(book: DataFrame, frequency_col: str | None = None) -> Bands:
    """Build income bands from exact quintiles. Equal incomes fall in the same band.

    ``frequency_col`` is an optional column with the number of loans each row represents.
    """
    *bounded_labels, top_label = QUINTILE_LABELS
    probabilities = {
        label: Fraction(k, len(QUINTILE_LABELS))
        for k, label in enumerate(bounded_labels, 1)
    }
    edges = (
        exact_quantiles(book, "annual_income", probabilities, frequency=frequency_col)
        .first()
        .asDict()
    )
    return Bands({**edges, top_label: math.inf})


_DERIVED_DIMENSIONS: dict[str, Callable[[DataFrame], Column]] = {
    "issue_period": lambda book: F.trunc("issue_date", "month"),
    "dti_band": lambda book: DTI_BANDS.of(F.col("dti") * 100),
    "loan_size_band": lambda book: LOAN_SIZE_BANDS.of(F.col("loan_amount")),
    "income_quintile": lambda book: income_quintile_bands(book).of(
        F.col("annual_income")
    ),
}


def with_dimensions(book: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Derive any requested dimensions (bands or ``issue_period``) that are not already present.

    Raises ``MissingColumnsError`` if a missing column cannot be derived.
    """
    missing_cols = dict.fromkeys(find_missing_columns(book, dimensions))
    if unknown_cols := [
        name for name in missing_cols if name not in _DERIVED_DIMENSIONS
    ]:
        raise MissingColumnsError(unknown_cols)
    if not missing_cols:
        return book
    return book.withColumns(
        {name: _DERIVED_DIMENSIONS[name](book) for name in missing_cols}
    )


def add_risk_flags(book: DataFrame) -> DataFrame:
    """Add outcome flags, net margin, and the DTI, loan size and income bands to each loan."""
    flagged_df = with_sql_columns(book, OUTCOME_SQL)
    return with_dimensions(
        flagged_df, ("dti_band", "loan_size_band", "income_quintile")
    )
