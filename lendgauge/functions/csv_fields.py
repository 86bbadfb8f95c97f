"""SQL expressions for parsing CSV lines whose schema varies by file.

``from_csv`` requires one schema for all lines, does not expose the field count and parses numbers
leniently. A loader that validates every line needs the raw fields.
"""

from lendgauge.functions.text import text_sql

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_BODY = '(?:[^"]++|"")*+'
_FIELD = text_sql(f',("{_QUOTED_BODY}"?[^,]*+|[^,]*+)')
_BODY_AND_REST = text_sql(f'(?s)"({_QUOTED_BODY})"?(.*)')
_PLAIN_INTEGER = text_sql(r"^-?[0-9]++\z")
_PLAIN_DECIMAL = text_sql(r"^-?[0-9]++(?:\.[0-9]++)?\z")


def split_fields_sql(line: str) -> str:
    """Return SQL to split a line into unquoted fields. An unclosed quote runs to end of line."""
    body, rest = (
        f"regexp_extract(field, {_BODY_AND_REST}, {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({body}, '""', '"'), {rest})"""
    quote_aware_split = (
        f"transform(regexp_extract_all(concat(',', {line}), {_FIELD}, 1),"
        f""" field -> if(startswith(field, '"'), {unquoted}, field))"""
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def parse_plain_number_sql(text: str, number_type: str) -> str:
    """Return SQL to parse plain decimal notation as ``number_type``; null if invalid or too big."""
    if number_type != "double":
        return f"try_cast(if({text} RLIKE {_PLAIN_INTEGER}, {text}, NULL) AS {number_type})"
    is_finite = f"(octet_length({text}) < 300 OR abs(try_cast({text} AS DOUBLE)) < double('inf'))"
    return f"try_cast(if({text} RLIKE {_PLAIN_DECIMAL} AND {is_finite}, {text}, NULL) AS DOUBLE)"
