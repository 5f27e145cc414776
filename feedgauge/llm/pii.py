"""Detect and mask PII using regexes, plus a CRF tagger for entities that regexes cannot capture.

The tagger labels every token of every text. It uses word shapes and context words to detect
entities such as names after a title, street addresses, birth dates and numbers in national formats.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm import arrays
from feedgauge.llm.crf import Crf, fit_crf
from feedgauge.llm.documents import text_or_empty
from feedgauge.llm.memory import releases_memory
from feedgauge.llm.word_shapes import FeatureIndexer, Tokeniser

# Each regex has prefilter characters: a text is searched only if it contains one of them. An
# email's local part matches on its own and an IP address cannot start inside a run of digits,
# which avoids rescanning a long word or number from each of its characters.
_BASE_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    ),
    "ip": ("0123456789", re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")),
    "card": ("0123456789", re.compile(r"[0-9](?:[ -]?[0-9])+")),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
}
BASE_KINDS = tuple(_BASE_PATTERNS)

_BATCH_BYTES = 1 << 19
# The feature window spans three tokens each way, and the outermost encodes adjacency to a fourth.
_CONTEXT_WORDS = 4
_NEXT_WORDS = re.compile(rf"(?:\s*+\S+){{0,{_CONTEXT_WORDS}}}")
_REST_OF_WORD = re.compile(r"\S*")
_SPAN = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "is_base": "bool"}
)


class Span(NamedTuple):
    """A PII match over the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    is_base: bool


@dataclass(frozen=True)
class Tagger:
    kinds: Sequence[str]
    tokeniser: Tokeniser
    numbers: FeatureIndexer
    crf: Crf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's spans of consecutive tokens with the same PII label."""
        offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts]).tolist()
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for chunk_offset, chunk in _iter_text_chunks("\n".join(texts)):
            for kind, start, end in self._runs(chunk):
                text_idx = bisect_right(offsets, chunk_offset + start) - 1
                shift = chunk_offset - offsets[text_idx]
                spans_by_text[text_idx].append(
                    Span(kind, start + shift, end + shift, False)
                )
        return spans_by_text

    def _runs(self, text: str) -> Iterator[tuple[str, int, int]]:
        starts, ends, is_line_start, emissions = map(
            np.concatenate, zip(*self._scored(text))
        )
        line_lengths = np.diff(np.flatnonzero(is_line_start), append=len(starts))
        labels = self.crf.best_labels(emissions, line_lengths)
        first_indices = np.flatnonzero(arrays.run_start_mask(labels) | is_line_start)
        last_indices = np.append(first_indices, len(labels))[1:] - 1
        for run_idx in np.flatnonzero(labels[first_indices]):
            kind = self.kinds[labels[first_indices[run_idx]] - 1]
            yield kind, int(starts[first_indices[run_idx]]), int(
                ends[last_indices[run_idx]]
            )

    def _scored(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token start offsets, end offsets, line-start flags and emission scores.

        To limit memory use, features are computed one chunk at a time, with surrounding context.
        """
        start, context = 0, np.zeros(1, np.int64)
        while start < len(text):
            window_start = context[0]
            end = _REST_OF_WORD.match(text, start + _BATCH_BYTES).end()
            tokens = self.tokeniser(
                text[window_start : _NEXT_WORDS.match(text, end).end()]
            )
            starts = tokens.starts + window_start
            ends = tokens.ends + window_start
            is_line_start = arrays.run_start_mask(tokens.slots - np.arange(len(starts)))
            chunk = slice(*np.searchsorted(starts, [start, end]))
            emissions = self.crf.emissions(self.numbers.of(tokens)[:, chunk])
            yield starts[chunk], ends[chunk], is_line_start[chunk], emissions
            start = end
            context = np.append(context, starts[chunk][-_CONTEXT_WORDS:])[
                -_CONTEXT_WORDS:
            ]


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train on at most ``max_examples`` short passages: ``text, spans(kind, start, end)``.

    Spans with a null field are ignored. With no examples, the tagger predicts no spans.
    """
    passages = examples.select(text_or_empty().alias("text"), "spans")
    rows = passages.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    offsets = arrays.lengths_to_offsets([len(row.text) + 1 for row in rows])
    spans = [
        (span.kind, offset + span.start, offset + span.end)
        for row, offset in zip(rows, offsets, strict=False)
        for span in row.spans or []
        if span and None not in span
    ]
    kinds = list(dict.fromkeys([*BASE_KINDS, *sorted({kind for kind, _, _ in spans})]))

    tokeniser = Tokeniser()
    tokens = tokeniser("\n".join(row.text for row in rows))
    labels = np.zeros(len(tokens.starts), np.int64)
    for kind, *bounds in spans:
        labels[slice(*np.searchsorted(tokens.starts, bounds))] = kinds.index(kind) + 1
    feature_indexer = FeatureIndexer(tokens)
    shape = (feature_indexer.size, len(kinds) + 1)
    crf = fit_crf(feature_indexer.of(tokens), tokens.line_lengths, labels, shape)
    return Tagger(kinds, tokeniser, feature_indexer, crf)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``spans(kind, start, end, is_base)``, ordered by kind, then start.

    Base spans are validated regex matches, and those of different kinds may overlap. A tagger span
    is included if it overlaps no base span and passes validation for its kind.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int, is_base boolean>>")
    @releases_memory
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(texts, tagger)], pa.list_(_SPAN))

    return docs.select("doc_id", find_spans(text_or_empty()).alias("spans"))


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one tag with the first span's kind. Null texts stay null.
    """

    @F.arrow_udf("string")
    @releases_memory
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_spans(*result) for result in _scan(texts, tagger)), pa.string()
        )

    return docs.withColumn("text", mask_texts(F.col("text").cast("string")))


def find_base_spans(text: str) -> list[Span]:
    """Find each regex's leftmost non-overlapping matches. Invalid ones are dropped, not retried."""
    return [
        Span(kind, *match.span(), True)
        for kind, (prefilter_chars, pattern) in _BASE_PATTERNS.items()
        if any(char in text for char in prefilter_chars)
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0], is_base=True)
    ]


def _scan(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str | None, list[Span]]]:
    for batch_slice in arrays.slice_by_bytes(texts, _BATCH_BYTES):
        batch = texts[batch_slice].to_pylist()
        for text, tagged in zip(
            batch, tagger.tag([text or "" for text in batch]), strict=True
        ):
            spans = find_base_spans(text or "")
            base_spans = _merge_overlapping_spans(spans)
            for span in tagged:
                n_preceding = bisect_left(
                    base_spans, span.end, key=lambda other: other.start
                )
                is_disjoint = (
                    n_preceding == 0 or base_spans[n_preceding - 1].end <= span.start
                )
                if is_disjoint and _is_valid(
                    span.kind, text[span.start : span.end], is_base=False
                ):
                    spans.append(span)
            yield text, sorted(
                spans, key=lambda span: (tagger.kinds.index(span.kind), span.start)
            )


def _is_valid(kind: str, value: str, is_base: bool) -> bool:
    """Return whether ``value`` is valid for its PII kind.

    Tagger spans are supported by context, so shorter card and phone numbers are accepted for them.
    """
    if kind == "email":
        return "@" in value or not is_base and "(at)" in value
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        is_ipv4 = len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
        return is_ipv4 or value.count(":") == 7
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return (16 if is_base else 13) <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or (8 if is_base else 7) <= len(digits) <= 15


def _iter_text_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` pairs: whole lines up to the size limit, or one oversized line."""
    start = 0
    while start < len(text):
        end = limit = start + _BATCH_BYTES
        if limit < len(text):
            end = (
                text.rfind("\n", start, limit) + 1
                or text.find("\n", limit) + 1
                or len(text)
            )
        yield start, text[start:end]
        start = end


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in _merge_overlapping_spans(spans):
        parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = span.end
    return "".join([*parts, text[cursor:]])
