"""Parse lines of delimited text into fields and typed values.

Spark's CSV reader repairs malformed quoting, takes one separator per read and trims numbers before
casting them. That is unsuitable for a load that must account for every line, so lines are split
and cast with the expressions below.
"""

from dataclasses import dataclass

from feedgauge.functions.sql import is_in, literal

SEPARATORS = (",", ";", "\t")

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class ValueType:
    """A Spark type and the regex that a string must fully match to be cast to it."""

    spark_type: str
    pattern: str | None


_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

VALUE_TYPES = {
    "int": ValueType("bigint", r"[+-]?\d++"),
    "float": ValueType("double", r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"),
    "bool": ValueType("boolean", r"(?i:true|false)"),
    "date": ValueType("date", _DATE_PATTERN),
    "timestamp": ValueType("timestamp_ntz", _DATE_PATTERN + r" \d\d:\d\d:[0-5]\d"),
    "text": ValueType("string", None),
}


def split_fields(line: str, sep: str) -> str:
    """Split a line into fields, keeping quotes; null for malformed quoting or unsupported ``sep``."""
    cases = " ".join(
        f"WHEN {literal(char)} THEN {_split_on_separator(line, char)}"
        for char in SEPARATORS
    )
    return f"CASE {sep} {cases} END"


def _split_on_separator(line: str, sep: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
    field_pattern = rf'("(?:[^"]++|"")*+"|(?!")[^{sep}]*+){sep}'
    line_pattern = rf"\A(?:{field_pattern})++\z"
    terminated_line = f"concat({line}, {literal(sep)})"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {literal(sep)})
        WHEN regexp_like({terminated_line}, {literal(line_pattern)})
            THEN regexp_extract_all({terminated_line}, {literal(field_pattern)}, 1)
    END"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def null_if_missing(text: str) -> str:
    return f"IF({is_in(text, MISSING_VALUES)}, NULL, {text})"


def try_cast_text(text: str, value_type: str) -> str:
    """Cast text to one of ``VALUE_TYPES`` without trimming; null if it is invalid for the type."""
    target = VALUE_TYPES[value_type]
    if target.pattern is None:
        return text
    anchored_pattern = literal(rf"\A{target.pattern}\z")
    return f"IF(regexp_like({text}, {anchored_pattern}), try_cast({text} AS {target.spark_type}), NULL)"
