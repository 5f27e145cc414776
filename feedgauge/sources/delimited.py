"""Read delimited files with per-file separators and headers as a single table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedgauge.functions.delimited import (
    null_if_missing,
    split_fields,
    try_cast_text,
    unquote,
)
from feedgauge.functions.sql import identifier, literal
from feedgauge.operators.frames import prevent_filter_pushdown
from feedgauge.operators.lookup import lookup_join

# A file's required leading columns, in order, mapped to their data types.
Layout = Mapping[str, str]

LINE_COLUMNS = ("file_id", "line_no", "line")


def layout_status_sql(layout: Layout) -> str:
    """Build SQL to classify ``columns`` as unreadable, missing_columns, wrong_order or ok."""
    expected = f"CAST(array({', '.join(map(literal, layout))}) AS array<string>)"
    return f"""CASE
        WHEN columns IS NULL THEN 'unreadable'
        WHEN size(array_except({expected}, columns)) > 0 THEN 'missing_columns'
        WHEN slice(columns, 1, {len(layout)}) != {expected} THEN 'wrong_order'
        ELSE 'ok'
    END"""


@dataclass(frozen=True)
class DelimitedFiles:
    """File metadata and data lines (excluding headers) for a set of delimited files.

    ``files`` has one row per ``file_id``, with its ``sep`` and ``columns`` (null if the file is
    unreadable). Methods that accept ``carry`` propagate those file-level columns to each line.
    Empty lines and lines with no matching row in ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_headers(cls, files: DataFrame, lines: DataFrame) -> "DelimitedFiles":
        """Parse each file's column names from its ``header`` using its ``sep``."""
        names_sql = (
            f"transform({split_fields('header', 'sep')}, name -> {unquote('name')})"
        )
        return cls(
            files.selectExpr("*", f"IF(header != '', {names_sql}, NULL) AS columns"),
            lines,
        )

    def where(self, condition: str) -> "DelimitedFiles":
        """Filter files by a SQL condition."""
        return DelimitedFiles(self.files.where(condition), self.lines)

    def having(self, layout: Layout) -> "DelimitedFiles":
        """Filter to files whose leading columns match the layout."""
        return self.where(f"{layout_status_sql(layout)} = 'ok'")

    def tagged(self, *expressions: str) -> "DelimitedFiles":
        """Add file-level columns that can be propagated to lines with ``carry``."""
        return DelimitedFiles(self.files.selectExpr("*", *expressions), self.lines)

    def split(self, carry: Sequence[str] = ()) -> DataFrame:
        """Split lines into still-quoted ``fields``, null if the count differs from the header's."""
        return prevent_filter_pushdown(self._split(carry), "fields")

    def values(self, carry: Sequence[str] = ()) -> DataFrame:
        """Explode well-formed lines into ``column_no`` and ``value`` (null if missing)."""
        base_columns = ["file_id", "line_no", *carry]
        return (
            self.split(carry)
            .selectExpr(*base_columns, "posexplode(fields) AS (position, field)")
            .selectExpr(
                *base_columns,
                "position + 1 AS column_no",
                f"{unquote('field')} AS text",
            )
            .selectExpr(
                *base_columns, "column_no", f"{null_if_missing('text')} AS value"
            )
        )

    def by_name(self, names: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
        """Select named columns from well-formed lines as strings, resolving positions per file."""
        position_exprs = [
            f"CAST(array_position(columns, {literal(name)}) AS int) - 1"
            for name in names
        ]
        with_positions = self.tagged(f"array({', '.join(position_exprs)}) AS positions")
        lines = with_positions.split([*carry, "positions"]).where("fields IS NOT NULL")
        with_text = _with_text_fields(
            lines, [f"positions[{n}]" for n in range(len(names))]
        )
        alias_exprs = [
            f"text_{n} AS {identifier(name)}" for n, name in enumerate(names)
        ]
        return with_text.selectExpr(*carry, "file_id", "line_no", *alias_exprs)

    def checked(self, layout: Layout, carry: Sequence[str] = ()) -> DataFrame:
        """Cast each line's fields to the layout's types and add ``fault``, null for valid lines.

        The error codes are bad_layout (the header does not match the layout), malformed (invalid
        quoting or wrong field count) and bad_type (a non-missing value cannot be cast to its type).
        """
        with_layout_flag = self.tagged(
            f"{layout_status_sql(layout)} = 'ok' AS has_layout"
        )
        positions = range(len(layout))
        with_text = _with_text_fields(
            with_layout_flag._split([*carry, "has_layout"]), list(map(str, positions))
        )
        typed_lines = with_text.selectExpr(
            "*",
            *(
                f"{try_cast_text(f'text_{n}', data_type)} AS value_{n}"
                for n, data_type in enumerate(layout.values())
            ),
        )
        cast_failed = " OR ".join(
            f"(text_{n} IS NOT NULL AND value_{n} IS NULL)" for n in positions
        )
        lines = typed_lines.selectExpr(
            *carry,
            *LINE_COLUMNS,
            f"""CASE
                WHEN NOT has_layout THEN 'bad_layout'
                WHEN fields IS NULL THEN 'malformed'
                WHEN {cast_failed or "false"} THEN 'bad_type'
            END AS fault""",
            *(f"value_{n} AS {identifier(name)}" for n, name in enumerate(layout)),
        )
        return prevent_filter_pushdown(lines, "fault", *layout)

    def valid(self, layout: Layout, carry: Sequence[str] = ()) -> DataFrame:
        """Return the typed values of lines that pass validation."""
        lines = self.having(layout).checked(layout, carry)
        return lines.where("fault IS NULL").drop("line", "fault")

    def _split(self, carry: Sequence[str]) -> DataFrame:
        files = self.files.selectExpr(
            "file_id", "sep", "array_size(columns) AS n_columns", *carry
        )
        return (
            lookup_join(self.lines.where("line != ''"), files, ["file_id"])
            .selectExpr("*", f"{split_fields('line', 'sep')} AS found")
            .selectExpr(
                *carry,
                *LINE_COLUMNS,
                "IF(array_size(found) = n_columns, found, NULL) AS fields",
            )
        )


def _with_text_fields(lines: DataFrame, positions: Sequence[str]) -> DataFrame:
    """Add the unquoted fields at ``positions`` as ``text_0``, ``text_1``, etc., null if missing."""
    field_exprs = [
        f"{unquote(f'get(fields, {position})')} AS field_{n}"
        for n, position in enumerate(positions)
    ]
    text_exprs = [
        f"{null_if_missing(f'field_{n}')} AS text_{n}" for n in range(len(positions))
    ]
    return lines.selectExpr("*", *field_exprs).selectExpr("*", *text_exprs)
