"""SQL expressions for cleaning raw columns.

They are SQL strings rather than ``Column`` objects so that views and saved models can embed them.
"""

from collections.abc import Iterable

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = r"((?!0000)\d{4})"
_DAY_FIRST = rf"(\d\d?)[-/](\d\d?)[-/]{_YEAR}"
_YEAR_FIRST = rf"{_YEAR}[-/](\d\d)[-/](\d\d)"
_DATE_OR_FALLBACK_PATTERN = (
    rf"(?s)^(?:{_PADDING}(?:{_DAY_FIRST}|{_YEAR_FIRST}){_PADDING}\z|.*)"
)


def quoted(name: str) -> str:
    """Quote a column name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(value: str) -> str:
    """Encode a string as a SQL literal, regardless of escaping and substitution settings."""
    if any(special in value for special in ("'", "\\", "${", "__")):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def list_sql(values: Iterable[str]) -> str:
    """Encode strings as comma-separated SQL literals."""
    return ", ".join(map(text_sql, values))


def trim_sql(column: str) -> str:
    """Return SQL to strip Unicode whitespace from both ends of ``column``.

    Trimming by a character set is about 20x slower than trimming spaces, so it is only used for
    values that do not start and end with a visible ASCII byte.
    """
    last_byte = f"substring(CAST({column} AS BINARY), -1)"
    has_ascii_ends = (
        f"ltrim({column}) >= '!' AND ltrim({column}) <= '~'"
        f" AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    )
    return f"if({has_ascii_ends}, ltrim({column}), btrim({column}, {text_sql(WHITE_SPACE)}))"


def parse_date_sql(column: str) -> str:
    """Return SQL to parse ``d-M-yyyy`` or ``yyyy-MM-dd``, with ``-`` or ``/``; null otherwise.

    Day/month order is never inferred: parsing month-first would move loans between months without
    changing any overall total. One regex replacement normalizes both formats to year-first and
    reduces all other input to ``--``; the cast then rejects invalid dates.
    """
    year_first = f"regexp_replace({column}, {text_sql(_DATE_OR_FALLBACK_PATTERN)}, '$3$4-$2$5-$1$6')"
    return (
        f"coalesce({_parse_date_fast_path_sql(column)}, try_cast({year_first} AS DATE))"
    )


def _parse_date_fast_path_sql(column: str) -> str:
    """Return SQL to parse only ``dd-MM-yyyy``, the dominant format, 3x as fast as a regex."""

    def slice_sql(start: int, length: int = 1) -> str:
        return f"substring(binary({column}), {start}, {length})"

    matches_format = (
        f"octet_length({column}) = 10 AND {slice_sql(3)} = binary('-') AND {slice_sql(6)} = binary('-')"
        f" AND {slice_sql(2)} >= binary('0') AND {slice_sql(2)} <= binary('9')"
        f" AND NOT endswith({column}, '0000')"
    )
    year_first = (
        f"string(concat({slice_sql(7, 4)}, {slice_sql(3, 4)}, {slice_sql(1, 2)}))"
    )
    return f"if({matches_format}, try_cast({year_first} AS DATE), NULL)"


def clean_column_sql(name: str, source_type: str, target_type: str) -> str:
    """Return SQL to cast a column to ``target_type``: trim strings, parse dates, null out NaN."""
    column = quoted(name)
    if (source_type, target_type) == ("string", "date"):
        return parse_date_sql(column)
    if source_type != target_type:
        column = f"try_cast({column} AS {target_type})"
    if target_type == "string":
        return trim_sql(column)
    if target_type == "double":
        return f"nanvl({column}, NULL)"
    return column
