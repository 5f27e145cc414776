"""Mine log templates for each script and flag runs that deviate from them.

A *template* is a message with its variable parts masked. Numbers are always masked. A token is
treated as variable when enough distinct messages differ only in that token.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.sql import exprs, literal
from feedgauge.operators.lookup import lookup_join
from feedgauge.operators.sequences import with_nearest_value
from feedgauge.runlogs import LINE_BLOCK
from feedgauge.runlogs.records import parse_lines
from feedgauge.runlogs.reliability import parse_log_names
from feedgauge.storage.tables import replace_table
from feedgauge.storage.workspace import checkpoint, stash

# Matches a single number or a list of numbers of any length.
_NUMBER_PATTERN = r"\d++(?:[.,] ?\d++)*+"
_WILDCARD = "<*>"


def learn_templates(
    lines: DataFrame, min_variants: int = 3, n_passes: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return templates ``(template_id, template)`` and events ``(log_id, line_no, template_id)``.

    Each pass can merge messages that still differed by one token after the previous pass.
    """
    masked_sql = f"regexp_replace(message, {literal(_NUMBER_PATTERN)}, '<N>')"
    masked_lines = stash(
        parse_lines(lines).selectExpr(
            "log_id",
            "line_no",
            f"concat_ws(' ', logger || ':' || level, {masked_sql}) AS shape",
        )
    )
    templates = masked_lines.selectExpr(
        "xxhash64(shape) AS shape_id", "shape AS template"
    ).distinct()
    for _ in range(n_passes):
        templates = _mask_variable_tokens(checkpoint(templates), min_variants)
    templates = checkpoint(
        templates.selectExpr("*", "xxhash64(template) AS template_id")
    )
    events = lookup_join(
        masked_lines.selectExpr("log_id", "line_no", "xxhash64(shape) AS shape_id"),
        templates.select("shape_id", "template_id"),
        ["shape_id"],
    )
    return templates.select("template_id", "template").distinct(), events.drop(
        "shape_id"
    )


def flag_anomalous_runs(
    logs: DataFrame,
    lines: DataFrame,
    warm_up_days: int = 14,
    rarity_threshold: float = 0.02,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each run's counts of new, rare and out-of-order messages, and its first anomaly.

    A template is new in the first run of a script that contains it, provided the script has been
    logging for ``warm_up_days``. It is rare if the fraction of the script's runs containing it is
    below ``rarity_threshold``. A transition between two templates is out of order if it falls below
    the same threshold among the runs containing the less frequent of the two.

    ``score`` is the total surprisal, in bits, of a run's anomalous templates and transitions, so
    review the highest-scoring runs first. If ``output_dir`` is set, the templates are written there
    as ``log_templates``, with their run and line counts.
    """
    templates, events = learn_templates(lines)
    runs = parse_log_names(logs).selectExpr(
        "log_id", "coalesce(script, '') AS script", "started_at"
    )
    transitions = checkpoint(_extract_transitions(events).join(runs, "log_id"))
    if output_dir:
        usage_aggs = exprs(
            "count(DISTINCT log_id) AS n_runs", "sum(n_lines) AS n_lines"
        )
        usage_counts = transitions.groupBy("template_id").agg(*usage_aggs)
        replace_table(
            templates.join(usage_counts, "template_id"), output_dir, "log_templates"
        )
    anomaly_stats = (
        _flag_transitions(transitions, runs, warm_up_days, rarity_threshold)
        .selectExpr(
            "*", "IF(is_new OR is_rare OR is_misplaced, line_no, NULL) AS odd_line_no"
        )
        .groupBy("log_id", "template_id")
        .agg(
            *exprs(
                "sum(n_lines) AS n_lines",
                "bool_or(is_new) AS is_new",
                "bool_or(is_rare) AS is_rare",
                "count_if(is_misplaced) AS n_misplaced",
                "min(odd_line_no) AS odd_line_no",
                """max(IF(is_new OR is_rare, template_bits, 0))
                    + sum(IF(is_misplaced, step_bits, 0)) AS bits""",
            )
        )
        .groupBy("log_id")
        .agg(
            *exprs(
                "sum(n_lines) AS n_lines",
                "count(*) AS n_templates",
                "count_if(is_new) AS n_new_templates",
                "count_if(is_rare) AS n_rare_templates",
                "sum(n_misplaced) AS n_out_of_order",
                "round(sum(bits), 3) AS score",
                "min(odd_line_no) AS first_odd_line_no",
                "min_by(template_id, odd_line_no) AS template_id",
            )
        )
    )
    count_columns = [
        "n_lines",
        "n_templates",
        "n_new_templates",
        "n_rare_templates",
        "n_out_of_order",
    ]
    scored_runs = runs.join(anomaly_stats, "log_id", "left").fillna(0, count_columns)
    return lookup_join(scored_runs, templates, ["template_id"], "left").selectExpr(
        "log_id",
        "script",
        "started_at",
        *count_columns,
        "coalesce(score, 0) AS score",
        "first_odd_line_no IS NOT NULL AS flagged",
        "first_odd_line_no",
        "template AS first_odd_template",
    )


def _mask_variable_tokens(templates: DataFrame, min_variants: int) -> DataFrame:
    """Mask tokens that vary across otherwise identical templates.

    A position is masked if it has at least ``min_variants`` distinct tokens, or if one of them is
    already a wildcard. Tokens are hashed with their positions and combined by XOR, so one more XOR
    removes a token from the hash. Templates that differ by one token then share a grouping key,
    which avoids pairwise comparison.

    The first token (logger and level) is never masked. A template is left unchanged if all its
    other tokens would be masked, since it would then hide every new message of the same length.
    """
    templates = templates.selectExpr("shape_id", "split(template, ' ') AS words")
    hashes_sql = "transform(words, (word, position) -> xxhash64(position, word))"
    tokens = (
        templates.selectExpr(
            "*", f"aggregate({hashes_sql}, 0L, (so_far, one) -> so_far ^ one) AS whole"
        )
        .selectExpr("shape_id", "whole", "posexplode(words) AS (position, word)")
        .where("position > 0")
        .selectExpr(
            "shape_id",
            "position",
            "word",
            "whole ^ xxhash64(position, word) AS context",
        )
    )
    is_variable = (
        f"count(DISTINCT word) >= {min_variants} OR bool_or(word = '{_WILDCARD}')"
    )
    variable_contexts = (
        tokens.groupBy("context")
        .agg(F.expr(f"{is_variable} AS varies"))
        .where("varies")
    )
    variable_positions = (
        lookup_join(tokens, variable_contexts, ["context"], "left_semi")
        .groupBy("shape_id")
        .agg(F.expr("collect_list(position) AS positions"))
    )
    masked_sql = f"transform(words, (word, n) -> IF(array_contains(positions, n), '{_WILDCARD}', word))"
    has_literal_token = f"size(array_remove(masked, '{_WILDCARD}')) > 1"
    return (
        templates.join(variable_positions, "shape_id", "left")
        .selectExpr("*", f"{masked_sql} AS masked")
        .selectExpr(
            "shape_id",
            f"array_join(IF({has_literal_token}, masked, words), ' ') AS template",
        )
    )


def _extract_transitions(events: DataFrame) -> DataFrame:
    """Return each run's distinct template transitions with their first line number and count."""
    with_previous = with_nearest_value(
        events,
        "template_id",
        "previous_id",
        keys=["log_id"],
        order=["line_no"],
        block=LINE_BLOCK,
    )
    return with_previous.groupBy("log_id", "previous_id", "template_id").agg(
        *exprs("min(line_no) AS line_no", "count(*) AS n_lines")
    )


def _flag_transitions(
    transitions: DataFrame, runs: DataFrame, warm_up_days: int, rarity_threshold: float
) -> DataFrame:
    """Add ``is_new``, ``is_rare`` and ``is_misplaced`` flags based on each script's baseline."""
    script_stats = runs.groupBy("script").agg(
        *exprs("count(*) AS n_runs", "min(started_at) AS since")
    )
    template_stats = transitions.groupBy("script", "template_id").agg(
        *exprs("count(DISTINCT log_id) AS n_with", "min(started_at) AS debut")
    )
    previous_template_stats = template_stats.selectExpr(
        "script", "template_id AS previous_id", "n_with AS n_with_previous"
    )
    transition_id_sql = "xxhash64(script, template_id, previous_id) AS step_id"
    baseline = (
        transitions.groupBy("script", "previous_id", "template_id")
        .agg(F.expr("count(*) AS n_with_step"))
        .join(template_stats, ["script", "template_id"])
        .join(previous_template_stats, ["script", "previous_id"], "left")
        .join(script_stats, "script")
        .selectExpr(
            transition_id_sql,
            f"IF(datediff(debut, since) >= {warm_up_days}, debut, NULL) AS late_debut",
            f"n_with < {rarity_threshold} * n_runs AS is_rare",
            f"""n_with_step < {rarity_threshold} * least(n_with, n_with_previous)
                AS is_misplaced""",
            "log2(n_runs / n_with) AS template_bits",
            "log2(least(n_with, n_with_previous) / n_with_step) AS step_bits",
        )
    )
    return lookup_join(
        transitions.selectExpr("*", transition_id_sql), baseline, ["step_id"]
    ).selectExpr("*", "(started_at = late_debut) IS TRUE AS is_new")
