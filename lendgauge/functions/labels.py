"""Display labels for dashboard cards and briefings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendgauge.functions.numbers import ColumnOrName, as_column, round_to_decimal


def format_card_currency(dollars: ColumnOrName) -> Column:
    """Format whole dollars for a dashboard card: ``$2.50B``, ``$1.25M``, ``$3.40K`` or ``$999``."""
    dollars = as_column(dollars)
    scaled = [
        F.when(
            dollars >= unit,
            F.concat(round_to_decimal(dollars / unit).cast("string"), F.lit(suffix)),
        )
        for unit, suffix in ((10**9, "B"), (10**6, "M"), (10**3, "K"))
    ]
    return F.concat(F.lit("$"), F.coalesce(*scaled, dollars.cast("string")))


def format_compact_currency(dollars: ColumnOrName) -> Column:
    """Format a signed dollar amount for report text: ``$1.25M``, ``-$3.4K`` or ``$12.50``."""
    magnitude = F.abs(dollars).cast("double")

    def format_scaled(unit: int, places: int, suffix: str) -> Column:
        return F.concat(
            F.format_number(round_to_decimal(magnitude / unit, places), places),
            F.lit(suffix),
        )

    return F.concat(
        F.when(as_column(dollars) < 0, "-$").otherwise("$"),
        F.when(magnitude >= 10**6, format_scaled(10**6, 2, "M"))
        .when(magnitude >= 10**3, format_scaled(10**3, 1, "K"))
        .otherwise(format_scaled(1, 2, "")),
    )


def trend_arrow(change: ColumnOrName) -> Column:
    """Return an up arrow for a positive or zero change and a down arrow for a negative one."""
    change = as_column(change)
    return F.when(change >= 0, "▲").when(change < 0, "▼")


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Fill each ``{}`` placeholder in ``template`` with a column value, or ``n/a`` for null."""
    format_args = [
        F.coalesce(as_column(value).cast("string"), F.lit("n/a")) for value in values
    ]
    return F.format_string(
        template.replace("%", "%%").replace("{}", "%s"), *format_args
    )
