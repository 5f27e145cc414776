"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fingerprint(text: str) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def components(fingerprints: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, linking by Hamming distance."""
    clusters = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        is_close = (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance
        if is_close and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {key: min(cluster) for key, cluster in clusters.items()}


def remove_repeated_spans(
    texts: dict[int, str], window: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[doc_id] = spans, bytes(
            b for b, is_dup in zip(data, mask, strict=True) if not is_dup
        )
    return results


def secrets(text: str) -> list[tuple[str, int, int]]:
    pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def personal_data(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_valid_card_number(value: str) -> bool:
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(get_digits(value)[::-1])
        )
        return (
            16 <= len(get_digits(value)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
