"""Helpers for quoting and composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | date | None

# Spark replaces ${name} in SQL text with a setting or environment variable, even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so ``agg`` and ``groupBy`` read like ``selectExpr``."""
    return [F.expr(expression) for expression in expressions]


def literal(value: Value) -> str:
    """Format a value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return str(value)


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def all_present(*columns: str) -> str:
    """Test whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def any_present(*columns: str) -> str:
    """Test whether at least one of the columns is non-null."""
    return "(" + " OR ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def map_column_values(column: str, mapping: Mapping[Value, Value]) -> str:
    """Build a ``CASE`` expression from a small mapping; unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {column} {cases} END"


def partition_by(keys: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause from keys ordered coarsest to finest.

    The keys are reversed because Spark sorts fastest when the first column has high cardinality.
    """
    return f"PARTITION BY {', '.join(reversed(keys))}"
