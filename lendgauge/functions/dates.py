"""Calendar arithmetic that does not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendgauge.functions.numbers import ColumnOrName
from lendgauge.functions.text import list_sql

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def month_name_sql(month: str, short: bool = False) -> str:
    """Return SQL that maps the month number expression ``month`` to its English name."""
    return (
        f"elt({month}, {list_sql(name[:3] if short else name for name in MONTH_NAMES)})"
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def months_apart(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
