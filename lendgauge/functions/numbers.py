"""Arithmetic helpers where division by zero returns null and an empty sum returns zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``.

    Multiplying first leaves only one floating-point rounding step, so a ratio of counts that falls
    exactly on a threshold or a half cent still does so as a double.
    """
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change, or null if ``previous`` is null or zero."""
    return pct(as_column(current) - as_column(previous), previous)


def rate_ratio(
    events: ColumnOrName,
    rows: ColumnOrName,
    base_events: ColumnOrName,
    base_rows: ColumnOrName,
) -> Column:
    """Return the ratio of ``events / rows`` to ``base_events / base_rows``, using one division."""
    return F.try_divide(
        as_column(events).cast("double") * as_column(base_rows),
        as_column(rows).cast("double") * as_column(base_events),
    )


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning zero if there are none."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def round_to_decimal(value: ColumnOrName, places: int = 2) -> Column:
    """Cast a value to a decimal for reporting, rounding half away from zero."""
    return as_column(value).try_cast(f"decimal(18,{places})")


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    denominator = F.sqrt(F.regr_sxx(left, right) * F.regr_syy(left, right))
    return F.try_divide(F.regr_sxy(left, right), denominator)


def average_rank(value: ColumnOrName, *by: str) -> Column:
    """Rank over a window partitioned by ``by``. Ties get their mean rank and nulls stay null."""
    value = as_column(value)
    window = Window.partitionBy(*by).orderBy(value.asc_nulls_last())
    return F.when(
        value.isNotNull(), (F.rank().over(window) + F.count(value).over(window)) / 2
    )
