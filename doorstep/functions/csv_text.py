"""Expressions that parse the shop's CSV dialect from string columns.

Lines end in LF or CRLF, and empty lines are skipped. A double-quoted field can contain commas, line
breaks and doubled quotes. Backslash is not an escape character, and whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values, whether quoted or not.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Candidate types for schema inference, narrowest first, each with the regex its values must match.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d{1,18}",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
}

# All quantifiers are possessive, so matching takes linear time and no stack space, regardless of field length.
_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_AND_COMMA = rf"({_QUOTED}[^,]*+),"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def split_records(content: Column) -> Column:
    """Split a file's content into an array of records, header first, dropping the byte-order mark and line endings."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def missing_as_null(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Avoids ``$``, which would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column, fractions: bool = False) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, returning null if invalid.

    With ``fractions``, fractional seconds and a ``T`` separator are also accepted.
    """
    time_pattern = (
        rf"[ T]{_TIME_PATTERN}(?:\.\d{{1,9}})?" if fractions else f" {_TIME_PATTERN}"
    )
    return F.when(
        matches(text, f"{_DATE_PATTERN}(?:{time_pattern})?"),
        text.try_cast("timestamp_ntz"),
    )


def parse_digits(text: Column) -> Column:
    """Parse one to nine digits as an integer, returning null for anything else."""
    return F.when(matches(text, r"\d{1,9}"), text.try_cast("int"))


def parse_as(text: Column, kind: str) -> Column:
    """Strictly parse a numeric or boolean string, returning null if invalid. A plain cast would accept ``1d``."""
    return F.when(
        matches(text, TYPE_PATTERNS["bigint" if kind == "int" else kind]),
        text.try_cast(kind),
    )


def inferred_type(text: Column) -> Column:
    """Build an aggregate that infers the narrowest type matching all non-null values, or ``empty`` if there are none."""
    type_expr = F.when(F.count(text) == 0, "empty")
    for type_name, pattern in TYPE_PATTERNS.items():
        type_expr = type_expr.when(F.bool_and(matches(text, pattern)), type_name)
    return type_expr.otherwise("string")
