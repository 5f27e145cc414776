"""Tests for secret scanning. All credentials in this file are fake."""

from feedgauge.llm.credentials import scan_secrets
from tests.llm import brute_force
from tests.llm.conftest import sort_rows

SCHEMA = "doc_id long, text string, owner string, repository string"


def test_base_spans_match_brute_force(corpus, odd_rows):
    texts = [
        "😀 é PassWord = 'hunter22' and API_KEY:\"a/b+c=d\" apikey=short",
        "secret:token: abcdefgh token=token=abcdefg ſecret=abcdefgh",
        f"AKIA{'Q' * 15} AKIA{'Q7' * 8} xAKIAAKIA{'7' * 14}",
        f"{'a1' * 11}f {'a1' * 12} token={'0f' * 20}",
        f"{'abc1' * 6}api_key=qqqqqq " * 300,
    ]
    rows = [
        *odd_rows,
        *enumerate(texts, 60),
        (60, texts[0]),
        (60, texts[1]),
        (None, texts[2]),
    ]
    scanned = scan_secrets(
        corpus([(*row, None, None) for row in rows], SCHEMA)
    ).collect()
    actual = [
        (i, [(f.kind, f.start, f.end) for f in findings if f.is_base])
        for i, findings in scanned
    ]
    expected = [(doc_id, brute_force.secrets(text or "")) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(expected)


def test_ownership_distinguishes_examples_from_live_credentials(corpus):
    repos_by_text = {
        "token=k3Jd9sLq0Zx1": [("ann", "site"), ("ann", "site"), ("ann", "tools")],
        "token=Wq8vN2mB7cX4": [("ann", "site"), ("bo", "site")],
        "token=p0Lk9Mn8Bv7C": [("ann", "site"), ("bo", "app"), (None, None)],
        "token=z1Xc2Vb3Nm4A": [("ann", str(n)) for n in range(9)] + [("bo", "app")],
        "token=changeme-2024": [("cy", "site")],
    }
    rows = [
        (n, text, *repo)
        for n, text in enumerate(repos_by_text)
        for repo in repos_by_text[text]
    ]
    scanned = scan_secrets(corpus(rows, SCHEMA)).collect()
    assert len(scanned) == len(rows)
    assert {(i, f.n_owners, f.n_repositories, f.verdict) for i, (f,) in scanned} == {
        (0, 1, 2, "live"),
        (1, 2, 2, "shared"),
        (2, 3, 3, "example"),
        (3, 2, 10, "example"),
        (4, 1, 1, "placeholder"),
    }


def test_additional_detectors_report_only_single_owner_secrets(corpus):
    unique = "Bearer k3Jd9sLq0Zx1Wq8vN2mB7cX4"
    shared = "Bearer p0Lk9Mn8Bv7Cz1Xc2Vb3Nm4A"
    rows = [
        (0, f"é {unique}", "ann", "site"),
        *((1, shared, owner, "site") for owner in "abc"),
    ]
    scanned = scan_secrets(corpus(rows, SCHEMA)).collect()
    actual = {
        i: [(f.kind, f.start, f.end, f.is_base) for f in findings]
        for i, findings in scanned
    }
    assert actual == {0: [("bearer", 2, 33, False)], 1: []}
