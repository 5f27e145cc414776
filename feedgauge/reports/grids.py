"""Pivoted report grids: one row per exchange, one column per period, missing counts left blank."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.storage.csv_files import write_single_file

EXCHANGE_LABEL_COLUMNS = ("country", "exchange_code", "exchange_name")


@dataclass(frozen=True)
class GridLayout:
    """Pivot column, row keys and CSV format of a report grid."""

    period_column: str
    heading_format: str
    sep: str
    row_keys: Sequence[str] = EXCHANGE_LABEL_COLUMNS

    def pivot(
        self,
        counts: DataFrame,
        headings: Mapping[date, str],
        sheet_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Pivot ``n_instruments`` into one column per heading, with nulls for missing counts."""
        keys = [*sheet_keys, *self.row_keys]
        return (
            counts.withColumn("period", F.expr(f"CAST({self.period_column} AS string)"))
            .groupBy(*keys)
            .pivot("period", [period.isoformat() for period in headings])
            .max("n_instruments")
            .toDF(*keys, *headings.values())
        )

    def numbered(
        self, counts: DataFrame, headings: Mapping[date, str], sheet: str
    ) -> DataFrame:
        """Build one grid per ``sheet`` value, numbering its rows from 1 in ``row_keys`` order."""
        window_spec = f"PARTITION BY {sheet} ORDER BY {', '.join(self.row_keys)}"
        return self.pivot(counts, headings, [sheet]).selectExpr(
            sheet, f"row_number() OVER ({window_spec}) AS row_no", f"* EXCEPT ({sheet})"
        )

    def write(self, counts: DataFrame, path: str) -> None:
        """Write materialised counts to a single file, with a column for each period that has data.

        Grid size is bounded by exchanges times periods regardless of quote volume, so the pivot
        runs in the single task that writes the file.
        """
        cells = counts.coalesce(1)
        periods = sorted(
            row[0] for row in cells.select(self.period_column).distinct().collect()
        )
        grid = self.pivot(
            cells, {day: day.strftime(self.heading_format) for day in periods}
        )
        write_single_file(
            grid.coalesce(1).sortWithinPartitions(*self.row_keys), path, self.sep
        )


DAILY_GRID = GridLayout("quote_date", "%Y-%m-%d", sep=",")
MONTHLY_GRID = GridLayout("month", "%Y-%m", sep=";")
