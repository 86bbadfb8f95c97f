"""Binning of numeric values into labelled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Consecutive right-closed intervals with an optional exclusive lower bound, ``floor``."""

    upper_edges: dict[str, float]
    floor: float | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """The labels from the lowest band to the highest."""
        return tuple(self.upper_edges)

    def of(self, value: Column) -> Column:
        """Return the label of the band containing ``value``, or null if it is out of range."""
        band = F.when(
            value.isNull() if self.floor is None else value <= self.floor, None
        )
        for label, edge in self.upper_edges.items():
            band = band.when(value <= edge, label)
        return band.cast("string")


# Debt-to-income bands, in percent.
DTI_BANDS = Bands(
    {"0-10%": 10, "10-15%": 15, "15-20%": 20, "20-25%": 25, "25%+": 100}, floor=-0.01
)

# Loan-size bands, in dollars.
LOAN_SIZE_BANDS = Bands(
    {
        "<$5K": 5_000,
        "$5-10K": 10_000,
        "$10-15K": 15_000,
        "$15-20K": 20_000,
        "$20-25K": 25_000,
        "$25K+": 1_000_000,
    },
    floor=0,
)

# Income quintiles; their edges are computed from the loan book.
QUINTILE_LABELS = ("Q1 (lowest)", "Q2", "Q3", "Q4", "Q5 (highest)")
