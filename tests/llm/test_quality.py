from feedgauge.llm.quality import Rule, evaluate_quality, compute_quality_metrics
from tests.llm import brute_force
from tests.llm.conftest import collect_rows, sort_rows, generate_prose


def test_quality_counts_match_brute_force(corpus, odd_rows):
    rows = [
        *odd_rows,
        (60, "a b c d\n\n \na b c d\n#*$ a b\n \na b c d\r\n"),
        (61, "x x x x"),
    ]
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert collect_rows(
        compute_quality_metrics(corpus(rows)).select("doc_id", *count_columns)
    ) == sort_rows(
        (doc_id, *brute_force.compute_quality_counts(text or ""))
        for doc_id, text in rows
    )


def test_low_quality_documents_violate_expected_rules(corpus):
    words = generate_prose(5).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    cases = [
        (generate_prose(5), []),
        (" ".join(words[:50]), []),
        (" ".join(words[:49]), ["too_short"]),
        (None, ["too_short"]),
        (" ".join(words[:40] * 2), ["repeated_phrases"]),
        (generate_prose(5) + "#" * 13, ["symbols"]),
        (generate_prose(5) + "x" * 2_000, ["word_length"]),
        (generate_prose(5) + " ".join(map(str, range(1_000, 1_060))), ["few_letters"]),
        (generate_prose(5).upper(), ["shouting", "few_stop_words"]),
        ("\nmenu\n".join(lines), ["repeated_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_lines"]),
        ("...\n".join(lines), ["cut_off_lines"]),
    ]
    evaluated = evaluate_quality(
        corpus((doc_id, text) for doc_id, (text, _) in enumerate(cases))
    ).sort("doc_id")
    actual = [(row.broken_rules, row.kept) for row in evaluated.collect()]
    assert actual == [(violations, not violations) for _, violations in cases]


def test_custom_rule_thresholds_are_inclusive(corpus):
    rules = [Rule("long_words", "word_chars", "n_words", most=2)]
    evaluated = evaluate_quality(corpus([(1, "ab cd"), (2, "ab cde"), (3, "")]), rules)
    assert collect_rows(evaluated.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_filter_runs_in_one_pass_without_shuffle_or_python_udf(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        evaluate_quality(docs)
        .where("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("Generate") == 1
    )
