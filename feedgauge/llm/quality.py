"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

Every metric is a built-in row-level expression, so the job is a single scan with no shuffle or
Python worker.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.documents import WORD_PATTERN, let, text_or_empty


class Rule(NamedTuple):
    """Require ``least <= count / per <= most``. The denominator and both bounds are optional."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self) -> Column:
        """Return whether the rule is violated. A zero denominator is not a violation."""
        value = F.try_divide(self.count, self.per) if self.per else F.col(self.count)
        is_out_of_range = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return F.coalesce(is_out_of_range, F.lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=3, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("few_letters", "n_letter_words", "n_words", least=0.7),
    Rule("shouting", "n_capitals", "word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "for",
        "was",
        "with",
        "be",
        "are",
    ),
    *(
        "le",
        "la",
        "les",
        "de",
        "des",
        "du",
        "et",
        "un",
        "une",
        "est",
        "dans",
        "pour",
        "qui",
    ),
    *(
        "der",
        "die",
        "das",
        "und",
        "den",
        "von",
        "zu",
        "mit",
        "ist",
        "nicht",
        "ein",
        "auf",
    ),
    *("el", "los", "las", "y", "en", "que", "del", "por", "con", "una", "para"),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the output of ``compute_quality_metrics`` with ``broken_rules`` and ``kept`` added.

    Thresholds are inclusive. Null and empty texts have zero counts and fail as too short.
    """
    violations = F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    )
    return compute_quality_metrics(docs, stop_words).withColumns(
        {
            "broken_rules": violations.cast("array<string>"),
            "kept": F.size(violations) == 0,
        }
    )


def compute_quality_metrics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the full-text counts that rules can reference.

    Words are split on ASCII whitespace, lengths are in code points, and blank lines are ignored.
    ``n_dup_lines`` excludes each line's first occurrence, whereas ``n_repeat_words`` counts the
    words in every occurrence of a repeated trigram.
    """
    text = F.col("text")

    def build_metrics(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}\S*")),
            "n_stop_words": _count_matching(words, lambda word: word.isin(*stop_words)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+$")
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # F.inline also stops a downstream filter from duplicating the whole expression for each rule.
    return docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", F.inline(F.transform(F.array(tokenized), build_metrics))
    )


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n).

    Hashes sort much faster than strings, so only trigrams that share a hash are compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]

    def resolve_trigram(packed_hash: Column) -> Column:
        pos = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_hashes = F.transform(
        start_words, lambda _, pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = F.transform(
        _filter_duplicate_keys(packed_hashes, lambda x: F.shiftright(x, 32)),
        resolve_trigram,
    )
    duplicates = _filter_duplicate_keys(candidates, lambda x: x.phrase)
    covered_positions = F.transform(
        duplicates, lambda x: F.array(x.at, x.at + 1, x.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. ``key`` must be their leading sort key."""
    return let(
        F.sort_array(items),
        lambda ordered: F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        ),
    )
