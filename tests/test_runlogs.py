"""Tests for run log analysis. All log lines are hand-written synthetic data."""

from datetime import date, datetime, timedelta

from feedgauge.functions.dates import Period
from feedgauge.runlogs import jobs, records, schedules, summaries, templates
from tests.builders import make_dataframe, collect_sorted_rows


def make_log_record(message: str, second: int = 0, day: int = 3) -> str:
    return f"202406{day:02} 10:00:{second:02} - __main__ -INFO - {message}"


def test_multiline_record_can_span_multiple_blocks(spark, tmp_path):
    raw_lines = [
        "before",
        "",
        make_log_record("long"),
        *map(str, range(9000)),
        make_log_record("next", day=4),
    ]
    lines = make_dataframe(
        spark,
        "run_logs",
        [(1, line_no, text) for line_no, text in enumerate(raw_lines)],
    )

    stored_records = jobs.write_records(lines, str(tmp_path))

    assert collect_sorted_rows(stored_records, "line_no", "level", "message") == [
        (0, None, "before\n"),
        (2, "INFO", "\n".join(["long", *raw_lines[3:-1]])),
        (9003, "INFO", "next"),
    ]
    assert (tmp_path / "log_records/log_day=2024-06-04").is_dir()


def test_stage_duration_spans_first_start_to_next_end_marker(spark):
    markers_by_line = {1: "end", 2: "start", 9000: "end", 9001: "start", 9002: "end"}
    seconds_by_line = {1: 1, 2: 2, 9000: 30, 9001: 31, 9002: 32}
    lines = [
        (1, n, make_log_record(f"stage {marker}: x", seconds_by_line[n]))
        for n, marker in markers_by_line.items()
    ]
    durations = records.compute_stage_durations(
        make_dataframe(spark, "run_logs", lines)
    )
    assert collect_sorted_rows(durations, "n_starts", "seconds") == [(2, 28)]


def test_only_tail_of_large_log_is_shuffled(spark, capsys):
    lines = make_dataframe(
        spark, "run_logs", [(1, line_no, str(line_no)) for line_no in range(50_000)]
    )
    run_summaries = summaries.summarise_runs(
        make_dataframe(spark, "log_files", [(1, "a/B.log")]), lines, 2
    )
    assert collect_sorted_rows(run_summaries, "subject", "tail") == [
        ("LOG_DEV: success - b.log", "49998\n49999")
    ]
    run_summaries.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_run_summary_reports_first_failure_and_deduplicates_errors(spark):
    raw_lines = [
        make_log_record("start", 5),
        "b ERROR: z",
        "ERROR: a",
        "c ERROR: z",
        "xxROR: a ERREUR",
    ]
    raw_lines += ["ERROR: a ERREUR", make_log_record("end", 47)]
    lines = make_dataframe(
        spark,
        "run_logs",
        [(1, line_no, text) for line_no, text in enumerate(raw_lines)],
    )
    logs = make_dataframe(spark, "log_files", [(1, "one.log"), (2, "empty.log")])
    run_summaries = summaries.summarise_runs(logs, lines, digest_skips=2)
    assert collect_sorted_rows(
        run_summaries, "log_id", "details", "elapsed_seconds", "n_lines", "digest"
    ) == [
        (1, "ERROR: z", 42, 7, "ERROR: z\nROR: a\nROR: a ERREUR"),
        (2, "SUCCESS - empty.log", None, 0, ""),
    ]


def test_templates_mask_numbers_and_variable_tokens(spark):
    messages = [f"copied {table} to {site}" for table in "abc" for site in "xyz"]
    messages += ["ids 1, 2, 3", "ids 4", "job started", "job ended"]
    lines = make_dataframe(
        spark,
        "run_logs",
        [(1, n, make_log_record(text)) for n, text in enumerate(messages)],
    )
    learned_templates, events = templates.learn_templates(lines)
    assert {
        text.removeprefix("__main__:INFO ") for _, text in learned_templates.collect()
    } == {
        "copied <*> to <*>",
        "ids <N>",
        "job started",
        "job ended",
    }
    assert events.count() == len(messages)


def test_unrelated_messages_get_separate_templates(spark):
    messages = ["started", "connected", "done", "Killed"]
    lines = make_dataframe(
        spark,
        "run_logs",
        [(1, n, make_log_record(text)) for n, text in enumerate(messages)],
    )
    learned_templates, _ = templates.learn_templates(lines)
    assert {
        text.removeprefix("__main__:INFO ") for _, text in learned_templates.collect()
    } == set(messages)


def test_runs_with_new_or_reordered_messages_are_flagged(spark, tmp_path):
    baseline = ["opened the source", "read 5 rows", "wrote a report"]
    runs = {log_id: baseline for log_id in range(100)}
    runs |= {50: [*baseline, "disk is on fire"], 60: baseline[::-1], 70: []}
    logs = [
        (n, f"{datetime(2024, 1, 1) + timedelta(n):%Y%m%d-%H%M%S}-s__job.log")
        for n in runs
    ]
    lines = [
        (n, line_no, make_log_record(text))
        for n, messages in runs.items()
        for line_no, text in enumerate(messages)
    ]

    tables = make_dataframe(spark, "log_files", logs), make_dataframe(
        spark, "run_logs", lines
    )
    scored_runs = templates.flag_anomalous_runs(*tables, output_dir=str(tmp_path))

    assert scored_runs.count() == len(runs)
    columns = ["log_id", "n_new_templates", "n_out_of_order", "first_odd_line_no"]
    # All three messages in the reversed run are out of order, as no other run starts the same way.
    assert collect_sorted_rows(scored_runs.where("flagged"), *columns) == [
        (50, 1, 0, 3),
        (60, 0, 3, 0),
    ]
    # An event seen in 1 of 100 runs has a surprisal of -log2(0.01) = 6.644 bits.
    scores = dict(
        collect_sorted_rows(scored_runs.where("score > 0"), "log_id", "score")
    )
    assert list(scores) == [50, 60] and scores[60] > scores[50] == 6.644
    stored_templates = spark.read.parquet(f"{tmp_path}/log_templates")
    assert collect_sorted_rows(stored_templates, "n_runs") == [
        (1,),
        (99,),
        (99,),
        (99,),
    ]


def test_run_one_second_past_grace_period_is_missed(spark):
    schedule_rows = [(1, "s", "daily", "Mon,Tue Wed", None, None, None, 5, 10)]
    timestamps = [
        "20240602-235500",
        "20240604-001501",
        "20240605-001500",
        "20240604-240000",
    ]
    logs = [
        (n, f"logs/{timestamp}-s-jobs__daily.log")
        for n, timestamp in enumerate(timestamps)
    ]
    tables = make_dataframe(spark, "job_schedules", schedule_rows), make_dataframe(
        spark, "scheduled_logs", logs
    )
    missed_runs = schedules.find_missed_runs(
        *tables, Period(date(2024, 6, 2), date(2024, 6, 8))
    )
    assert collect_sorted_rows(
        missed_runs, "due_at", "previous_run_at", "next_run_at"
    ) == [
        (
            datetime(2024, 6, 4, 0, 5),
            datetime(2024, 6, 2, 23, 55),
            datetime(2024, 6, 4, 0, 15, 1),
        )
    ]
