"""Summarise run outcomes and rank recurring errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.log_lines import (
    DIGEST_PREFIX_LENGTH,
    FAILURE_MARKER,
    digest_text,
    failure_details,
    parse_line_timestamp,
    log_name,
    has_failure_marker,
    mentions_error,
)
from feedgauge.functions.sql import exprs, literal
from feedgauge.operators.histograms import with_rank_by_count
from feedgauge.storage.workspace import checkpoint


def compute_run_totals(lines: DataFrame) -> DataFrame:
    """Compute the line count, elapsed seconds, and failure and error flags per non-empty log."""
    return (
        lines.selectExpr(
            "log_id", "line", f"{parse_line_timestamp('line')} AS logged_at"
        )
        .groupBy("log_id")
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "CAST(max(logged_at) - min(logged_at) AS bigint) AS elapsed_seconds",
                f"bool_or({has_failure_marker('line')}) AS failed",
                f"bool_or({mentions_error('line')}) AS has_errors",
            )
        )
    )


def summarise_runs(
    logs: DataFrame,
    lines: DataFrame,
    tail_lines: int = 20,
    subject_prefix: str = "LOG_DEV",
    failure_marker: str = FAILURE_MARKER,
    digest_skips: int = DIGEST_PREFIX_LENGTH,
) -> DataFrame:
    """Summarise each run: status, first failure, duration, error digest and log tail."""
    file_name = log_name("log_path")
    return (
        logs.join(
            _aggregate_outcomes(lines, failure_marker, digest_skips), "log_id", "left"
        )
        .join(_collect_log_tails(lines, tail_lines), "log_id", "left")
        .selectExpr(
            "log_id",
            "IF(failure IS NULL, 'SUCCESS', 'ERROR') AS status",
            f"{literal(subject_prefix)} || ': ' || lower(status || ' - ' || {file_name}) AS subject",
            f"coalesce(failure, 'SUCCESS - ' || {file_name}) AS details",
            "elapsed_seconds",
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(digest, '') AS digest",
            "coalesce(tail, '') AS tail",
        )
    )


def rank_error_signatures(lines: DataFrame) -> DataFrame:
    """Group error messages with numbers masked, and rank them by the number of runs affected."""
    signatures = (
        lines.where(mentions_error("line"))
        .selectExpr(
            "*", f"regexp_replace({digest_text('line')}, '[0-9]+', '#') AS signature"
        )
        .groupBy("signature")
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "count(DISTINCT log_id) AS n_logs",
                "min(line) AS example",
            )
        )
    )
    ranked = with_rank_by_count(checkpoint(signatures), "n_logs", "error_rank")
    return ranked.select("signature", "n_lines", "n_logs", "error_rank", "example")


def _aggregate_outcomes(
    lines: DataFrame, failure_marker: str, digest_skips: int
) -> DataFrame:
    """Aggregate totals and errors per log in a single scan.

    Partial aggregation reduces a log's non-error lines to one row per task.
    """
    details_expr = f"IF({has_failure_marker('line', failure_marker)}, {failure_details('line', failure_marker)}, NULL)"
    message_expr = (
        f"IF({mentions_error('line')}, {digest_text('line', digest_skips)}, NULL)"
    )
    return (
        lines.selectExpr("*", f"{parse_line_timestamp('line')} AS logged_at")
        .groupBy(
            "log_id", *exprs(f"{message_expr} AS message", f"{details_expr} AS details")
        )
        .agg(
            *exprs(
                "count(*) AS n_lines",
                "min(line_no) AS line_no",
                "min(logged_at) AS first_at",
                "max(logged_at) AS last_at",
            )
        )
        .groupBy("log_id")
        .agg(
            *exprs(
                "sum(n_lines) AS n_lines",
                "CAST(max(last_at) - min(first_at) AS bigint) AS elapsed_seconds",
                "min(IF(details IS NULL, NULL, struct(line_no, details))).details AS failure",
                r"array_join(sort_array(collect_set(message)), '\n') AS digest",
            )
        )
    )


def _collect_log_tails(lines: DataFrame, n_lines: int) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so each task sends only its tail.
    reverse_row_number = "row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC)"
    sorted_lines = "sort_array(collect_list(struct(line_no, line))).line"
    return (
        lines.selectExpr("*", f"{reverse_row_number} AS from_end")
        .where(f"from_end <= {n_lines}")
        .groupBy("log_id")
        .agg(F.expr(rf"array_join({sorted_lines}, '\n') AS tail"))
    )
