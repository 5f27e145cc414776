"""Parse raw log lines into records and stage durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.log_lines import RECORD_HEADER_PATTERN, parse_line_timestamp
from feedgauge.functions.sql import exprs, literal, partition_by
from feedgauge.operators.frames import prevent_filter_pushdown
from feedgauge.runlogs import LINE_BLOCK

_RECORD_COLUMNS = (
    "log_id",
    "line_no",
    "logged_at",
    "logger",
    "level",
    "message",
    "n_lines",
)
_STAGE_LINE_PATTERN = (
    r"(?s)\A\d{8} \d\d:\d\d:\d\d - __main__ -INFO - stage (start|end): (.+)"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``logged_at``, ``logger``, ``level`` and ``message``.

    For continuation lines, ``message`` holds the whole line and the other three are null.
    """
    header_pattern = literal(RECORD_HEADER_PATTERN)
    timestamped_lines = lines.selectExpr(
        "*",
        f"IF(regexp_like(line, {header_pattern}), {parse_line_timestamp('line')}, NULL) AS logged_at",
    )
    # The header has six tokens: date, time, dash, logger, dash-prefixed level and dash.
    split_lines = timestamped_lines.selectExpr(
        "*", "IF(logged_at IS NULL, NULL, split(line, ' ', 7)) AS words"
    )
    return split_lines.selectExpr(
        "log_id",
        "line_no",
        "logged_at",
        "words[3] AS logger",
        "substr(words[4], 2) AS level",
        "coalesce(words[6], line) AS message",
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, appending tracebacks and other continuation lines to its message.

    Lines are first merged within each block. Only a block's first and last fragments can belong to
    a record that spans blocks, so only those are merged again per log.
    """
    fragments = parse_lines(lines).selectExpr(
        "*", "1L AS n_lines", f"{LINE_BLOCK} AS block"
    )
    fragments = _merge_continuations(fragments, "log_id", "block").selectExpr(
        "*",
        "logged_at IS NULL OR line_no = max(line_no) OVER (PARTITION BY log_id, block) AS at_edge",
    )
    boundary_records = _merge_continuations(fragments.where("at_edge"), "log_id")
    return (
        fragments.where("NOT at_edge")
        .select(*_RECORD_COLUMNS)
        .union(boundary_records.select(*_RECORD_COLUMNS))
    )


def compute_stage_durations(lines: DataFrame) -> DataFrame:
    """Compute the time from first start to next end per run and stage, or null if unfinished."""
    pattern = literal(_STAGE_LINE_PATTERN)
    stage_events = lines.where(
        f"contains(line, ' - stage ') AND regexp_like(line, {pattern})"
    ).selectExpr(
        "log_id",
        "line_no",
        f"{LINE_BLOCK} AS block",
        f"regexp_extract(line, {pattern}, 2) AS stage",
        f"regexp_extract(line, {pattern}, 1) = 'start' AS is_start",
        f"{parse_line_timestamp('line')} AS logged_at",
    )
    event_struct = "struct(line_no, logged_at)"
    # The matching end event is either the first in its block or the first after that block's
    # first start event.
    block_summaries = (
        prevent_filter_pushdown(stage_events, "logged_at")
        .where("logged_at IS NOT NULL")
        .selectExpr(
            "*",
            f"min(IF(is_start, {event_struct}, NULL)) OVER (PARTITION BY log_id, stage, block) AS opening",
            f"IF(is_start, NULL, {event_struct}) AS closing",
        )
        .groupBy("log_id", "stage", "block")
        .agg(
            *exprs(
                "count_if(is_start) AS n_starts",
                "min(opening) AS opening",
                "min(closing) AS first_end",
                "min(IF(closing > opening, closing, NULL)) AS own_end",
            )
        )
    )
    return (
        block_summaries.selectExpr(
            "*", "min(opening) OVER (PARTITION BY log_id, stage) AS first_start"
        )
        .groupBy("log_id", "stage")
        .agg(
            *exprs(
                "sum(n_starts) AS n_starts",
                "min(opening).logged_at AS started_at",
                "min(IF(first_end > first_start, first_end, own_end)).logged_at AS ended_at",
            )
        )
        .where("n_starts > 0")
        .withColumn("seconds", F.expr("CAST(ended_at - started_at AS bigint)"))
    )


def _merge_continuations(fragments: DataFrame, *partition_keys: str) -> DataFrame:
    """Merge headerless fragments into the preceding fragment with a header in their partition."""
    window_spec = f"OVER ({partition_by(partition_keys)} ORDER BY line_no)"
    sorted_messages = "sort_array(collect_list(struct(line_no, message))).message"
    return (
        fragments.selectExpr("*", f"count(logged_at) {window_spec} AS record_no")
        .groupBy(*partition_keys, "record_no")
        .agg(
            *exprs(
                "min(line_no) AS line_no",
                *(
                    f"max({column}) AS {column}"
                    for column in ("logged_at", "logger", "level")
                ),
                rf"array_join({sorted_messages}, '\n') AS message",
                "sum(n_lines) AS n_lines",
            )
        )
        .drop("record_no")
    )
