"""Track the status of job runs from a stream of log lines."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.log_lines import failure_details, has_failure_marker
from feedgauge.functions.sql import exprs
from feedgauge.storage.tables import AppendOnlyTables
from feedgauge.storage.upserts import UpsertTable, range_predicate_sql
from feedgauge.storage.workspace import checkpoint
from feedgauge.streaming.job import StreamJob

_ALERT_SCHEMA = "log_id bigint, error_line_no bigint, details string"
_STATUS_SCHEMA = (
    f"{_ALERT_SCHEMA}, n_lines bigint, last_line_no bigint, last_line string"
)


class RunStatus(StreamJob):
    """Maintains run statuses in ``root/status`` and one alert per failed run in ``root/alerts``.

    Log lines may arrive out of order and across batches. The table is the only state, so finished
    runs use no executor memory, and each batch upserts only the runs that appear in it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = AppendOnlyTables(spark, root)
        self._status = UpsertTable(
            spark, f"{root}/status", _STATUS_SCHEMA, ["log_id"], _summarise
        )

    def store(self, rows: DataFrame, batch_id: str) -> None:
        is_failure = has_failure_marker("line")
        lines = rows.selectExpr(
            "log_id",
            f"IF({is_failure}, line_no, NULL) AS error_line_no",
            f"IF({is_failure}, {failure_details('line')}, NULL) AS details",
            "1L AS n_lines",
            "line_no AS last_line_no",
            "line AS last_line",
        )
        updates = checkpoint(_summarise(lines))
        self._log.recover()
        existing_alerts = self.alerts().where(range_predicate_sql(updates, "log_id"))
        new_alerts = updates.where("error_line_no IS NOT NULL").join(
            existing_alerts, "log_id", "left_anti"
        )
        self._log.append(
            batch_id,
            {"alerts": new_alerts.select("log_id", "error_line_no", "details")},
        )
        self._status.upsert(batch_id, updates)

    def read(self) -> DataFrame:
        return self._status.read().selectExpr(
            "log_id",
            "IF(error_line_no IS NULL, 'SUCCESS', 'ERROR') AS status",
            "error_line_no",
            "details",
            "n_lines",
            "last_line",
        )

    def alerts(self) -> DataFrame:
        """Return one alert per failed run, with the earliest failure known when it was raised."""
        return self._log.read("alerts", _ALERT_SCHEMA)


def _summarise(parts: DataFrame) -> DataFrame:
    return parts.groupBy("log_id").agg(
        *exprs(
            "min(error_line_no) AS error_line_no",
            "min_by(details, error_line_no) AS details",
            "sum(n_lines) AS n_lines",
            "max(last_line_no) AS last_line_no",
            "max_by(last_line, last_line_no) AS last_line",
        )
    )
