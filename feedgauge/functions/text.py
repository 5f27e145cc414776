"""Sanitize text for printing and for use in file and directory names."""

import fnmatch

from feedgauge.functions.sql import literal

# Regex character classes: C0 and C1 controls, and characters unsafe in paths or in file names.
CONTROL_CHARACTERS = r"\p{Cc}"
UNSAFE_IN_PATHS = r'[<>:"/\\|?*\x00 ]'
UNSAFE_IN_FILE_NAMES = r"[^\p{L}\p{N}_\-. ]"

FALLBACK_NAME = "empty_name_"


def strip_control_characters(text: str) -> str:
    """Remove U+0000 to U+001F and U+007F to U+009F, which include tabs and line breaks."""
    return f"regexp_replace({text}, {literal(CONTROL_CHARACTERS)}, '')"


def sanitize_path_component(
    text: str, replacement: str = "_", unsafe_pattern: str = UNSAFE_IN_PATHS
) -> str:
    """Replace separators, wildcards, NUL and spaces so the text can be used as a directory name."""
    escaped_replacement = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return f"regexp_replace({text}, {literal(unsafe_pattern)}, {literal(escaped_replacement)})"


def is_blank_name(text: str) -> str:
    """Test whether sanitizing the text as a file name would leave only underscores and spaces."""
    return rf"NOT regexp_like({text}, r'[\p{{L}}\p{{N}}\-.]')"


def file_safe_stem(text: str) -> str:
    """Replace each unsafe character with ``_``, using the fallback name if the result is blank."""
    sanitized = f"regexp_replace({text}, {literal(UNSAFE_IN_FILE_NAMES)}, '_')"
    return f"IF({is_blank_name(text)}, {literal(FALLBACK_NAME)}, {sanitized})"


def file_safe_name(text: str) -> str:
    """Return the sanitized stem, appending a deterministic hash to disambiguate fallback names."""
    return f"concat({file_safe_stem(text)}, IF({is_blank_name(text)}, sha2({text}, 256), ''))"


def matches_glob(name: str, pattern: str) -> str:
    """Test whether a name fully matches a case-sensitive glob pattern such as ``*.csv``."""
    if not pattern:
        raise ValueError("The file name pattern is empty")
    anchored_pattern = rf"\A{fnmatch.translate(pattern)}\z"
    return f"regexp_like({name}, {literal(anchored_pattern)})"
