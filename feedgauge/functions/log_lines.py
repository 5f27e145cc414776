"""Parse run-log lines of the form ``yyyyMMdd HH:mm:ss - logger -LEVEL - message``."""

from feedgauge.functions.sql import literal

# A run fails on the first marker. Lines with an error word, even without a colon, go in the digest.
FAILURE_MARKER = "ERROR:"
ERROR_WORDS = ("ERROR", "ERREUR")

# Digests drop this many leading characters, so duplicates with different timestamps compare equal.
DIGEST_PREFIX_LENGTH = 27

RECORD_HEADER_PATTERN = r"\A\d{8} \d\d:\d\d:\d\d - ([^ ]++) -([A-Z]++) - "


def has_failure_marker(line: str, marker: str = FAILURE_MARKER) -> str:
    return f"contains({line}, {literal(marker)})"


def failure_details(line: str, marker: str = FAILURE_MARKER) -> str:
    """Extract the text from the first failure marker to the end of the line."""
    return f"substr({line}, instr({line}, {literal(marker)}))"


def mentions_error(line: str) -> str:
    return (
        "("
        + " OR ".join(f"contains({line}, {literal(word)})" for word in ERROR_WORDS)
        + ")"
    )


def digest_text(line: str, prefix_length: int = DIGEST_PREFIX_LENGTH) -> str:
    return f"substr({line}, {prefix_length + 1})"


def parse_line_timestamp(line: str) -> str:
    """Parse the line's leading timestamp; null if it is missing or invalid."""
    return _parse_leading_timestamp(
        line, r"\d{8} \d\d:\d\d:[0-5]\d", clock_at=(10, 13, 16)
    )


def log_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def parse_run_start(name: str) -> str:
    """Parse the timestamp from a log name's ``yyyyMMdd-HHmmss-`` prefix; null for other names."""
    return _parse_leading_timestamp(name, r"\d{8}-\d{4}[0-5]\d-", clock_at=(10, 12, 14))


def _parse_leading_timestamp(
    text: str, pattern: str, clock_at: tuple[int, int, int]
) -> str:
    spans = [(1, 4), (5, 2), (7, 2), *((position, 2) for position in clock_at)]
    parts = ", ".join(
        f"try_cast(substr({text}, {pos}, {width}) AS int)" for pos, width in spans
    )
    anchored_pattern = literal(rf"\A(?!0000){pattern}")
    return f"IF(regexp_like({text}, {anchored_pattern}), try_make_timestamp_ntz({parts}), NULL)"
