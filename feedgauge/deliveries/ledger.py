"""Track ingestion progress per file so that file changes never cause lost or duplicate rows.

Each read of a file adds a ledger entry with its ``revision``, its last line and a digest of the
preceding lines. When the revision changes, the digest distinguishes an append from a rewrite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs
from feedgauge.operators.lookup import lookup_join
from feedgauge.schemas import to_ddl
from feedgauge.sources.landing import LOCATION_COLUMNS

CHANGED = "changed_after_load"

LEDGER_SCHEMA = f"""file_id bigint, {to_ddl(dict.fromkeys(LOCATION_COLUMNS, "string"))}, verdict string,
    n_lines bigint, n_accepted bigint, n_quarantined bigint, first_date date, last_date date,
    take_no int, revision string, digest bigint,
    last struct<line_no bigint, line string, is_loaded boolean>"""

_LINE_HASH = "xxhash64(line_no, line)"


def summarize_by_file(entries: DataFrame) -> DataFrame:
    """Return one row per file with its latest ``verdict`` and line counts summed over all loads."""
    return entries.groupBy("file_id").agg(
        *exprs(
            *(
                f"max_by({name}, take_no) AS {name}"
                for name in (*LOCATION_COLUMNS, "verdict")
            ),
            *(
                f"sum({name}) AS {name}"
                for name in ("n_lines", "n_accepted", "n_quarantined")
            ),
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
        )
    )


def find_pending_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the new or modified files, with their previous ledger state in ``before``."""
    state_sql = "max_by(struct(take_no, revision, digest, last), take_no) AS before"
    latest_state = entries.groupBy("file_id").agg(
        *exprs(state_sql, "sum(n_accepted) > 0 AS has_rows")
    )
    return files.join(latest_state, "file_id", "left").where(
        "NOT revision <=> before.revision"
    )


def flag_new_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``is_new`` to the validated lines of pending files, marking those not yet processed.

    An appended file resumes after its last processed line, or at that line if it was truncated and
    rejected. A line modified after loading gets the fault ``changed_after_load``. In a rewritten
    file every line gets that fault, since any of them could duplicate a loaded row.
    """
    checkpoints = files.where("has_rows").select(
        "file_id", "before.digest", "before.last"
    )
    if checkpoints.isEmpty():
        return lines.selectExpr("*", "true AS is_new", "false AS is_rewritten")
    lines = lookup_join(lines, checkpoints, ["file_id"], "left")
    prefix_digest = f"bit_xor(IF(line_no < last.line_no, {_LINE_HASH}, 0))"
    is_rewritten = (
        f"({prefix_digest} != max(digest) OR max(line_no) < max(last.line_no)) IS TRUE"
    )
    rewrite_flags = lines.groupBy("file_id").agg(
        F.expr(f"{is_rewritten} AS is_rewritten")
    )
    was_loaded = "line_no = last.line_no AND last.is_loaded"
    is_processed = (
        "line_no < last.line_no OR line_no = last.line_no AND line = last.line"
    )
    return (
        lookup_join(lines, rewrite_flags, ["file_id"])
        .withColumn("is_new", F.expr(f"is_rewritten OR ({is_processed}) IS NOT TRUE"))
        .withColumn(
            "fault", F.expr(f"IF(is_rewritten OR {was_loaded}, '{CHANGED}', fault)")
        )
        .drop("digest", "last")
    )


def build_ledger_entries(
    files: DataFrame, lines: DataFrame, status_sql: str, date_sql: str
) -> DataFrame:
    """Build ledger entries from pending files and the output of ``flag_new_lines``.

    ``status_sql`` and ``date_sql`` are SQL expressions. A rewritten or emptied file keeps its
    previous digest, so ingestion resumes only once the loaded lines are restored to their
    original positions.
    """
    date_sql = f"IF(is_new AND fault IS NULL, CAST({date_sql} AS date), NULL)"
    is_loaded = f"coalesce(fault = '{CHANGED}', true) AS is_loaded"
    file_stats = lines.groupBy("file_id").agg(
        *exprs(
            "count_if(is_new) AS n_lines",
            "count_if(is_new AND fault IS NULL) AS n_accepted",
            "count_if(is_new AND fault IS NOT NULL) AS n_quarantined",
            f"min({date_sql}) AS first_date",
            f"max({date_sql}) AS last_date",
            f"bit_xor({_LINE_HASH}) AS all_lines",
            f"max_by(struct(line_no, line, {is_loaded}), line_no) AS ending",
            "bool_or(is_rewritten) AS is_rewritten",
        )
    )
    return (
        files.join(file_stats.select("*", "ending.*"), "file_id", "left")
        .fillna(0, ["n_lines", "n_accepted", "n_quarantined"])
        .selectExpr(
            "file_id",
            *LOCATION_COLUMNS,
            f"IF(is_rewritten, '{CHANGED}', {status_sql}) AS verdict",
            *("n_lines", "n_accepted", "n_quarantined", "first_date", "last_date"),
            "coalesce(before.take_no, 0) + 1 AS take_no",
            "revision",
            f"IF(NOT is_rewritten, all_lines ^ {_LINE_HASH}, before.digest) AS digest",
            "IF(NOT is_rewritten, ending, before.last) AS last",
        )
    )
