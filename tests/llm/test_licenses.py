import math
import textwrap

import pytest

from feedgauge.llm.license_templates import FULL_TEXTS, TEMPLATES, LICENSE_VARIANTS
from feedgauge.llm.licenses import scan_licenses
from feedgauge.sources.local import create_local_dataframe
from tests.llm.conftest import collect_rows, sort_rows, generate_prose

SCHEMA = "doc_id long, repository string, path string, text string"
MIT, GPL, APACHE = (
    LICENSE_VARIANTS[name][-1] for name in ("MIT", "GPL-3.0", "Apache-2.0")
)


def test_files_inherit_from_nearest_license_file_in_repository(corpus):
    cases = [
        (
            "r",
            "LICENSE",
            f"Copyright (c) 2020 Nobody\n\n{MIT}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("r", "a/b/c/deep.py", generate_prose(1), "MIT", "inherited", "LICENSE"),
        ("r", "license.py", None, "MIT", "inherited", "LICENSE"),
        ("r", "lib/COPYING", GPL, "GPL-3.0", "license_file", "lib/COPYING"),
        ("r", "./lib//x/y.c", "", "GPL-3.0", "inherited", "lib/COPYING"),
        ("r", "library/z.c", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/own.c",
            f"{generate_prose(2, 20_000)}\n{APACHE}",
            "Apache-2.0",
            "header",
            "lib/own.c",
        ),
        (
            "r",
            "odd/LICENCE.md",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "odd/LICENCE.md",
        ),
        ("r", "odd/v.c", "", "NOASSERTION", "inherited", "odd/LICENCE.md"),
        ("other", "a/b.py", generate_prose(3), None, None, None),
        (None, "a/b.py", generate_prose(3), None, None, None),
        ("r", None, "Released under the MIT License.", "MIT", "header", None),
        ("r", None, None, None, None, None),
        ("tie", "LICENSE-1", MIT, "MIT", "license_file", "LICENSE-1"),
        ("tie", "LICENSE-2", APACHE, "Apache-2.0", "license_file", "LICENSE-2"),
        ("tie", "main.rs", "", "Apache-2.0", "inherited", "LICENSE-2"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    scanned = scan_licenses(
        corpus([(n, *case[:3]) for n, case in cases_with_ids], SCHEMA)
    )
    assert collect_rows(
        scanned.select("doc_id", "license", "basis", "evidence_path")
    ) == sort_rows((n, *case[3:]) for n, case in cases_with_ids)


def test_full_license_texts_are_detected_and_inherited(corpus):
    assert set(LICENSE_VARIANTS) - set(FULL_TEXTS) == {"LicenseRef-Proprietary"}
    # The copyright holder is fictional.
    notice = "Copyright (c) 2020 Nobody. All rights reserved.\n\n\n"
    rows, expected = [], []
    for name, text in FULL_TEXTS.items():
        for folder, content in {
            "verbatim": text,
            "signed": notice + textwrap.fill(text, 60),
        }.items():
            path = f"{folder}/COPYING"
            rows += [
                (1, name, path, content),
                (2, name, f"{folder}/src/main.c", generate_prose(1)),
            ]
            expected += [
                (name, name, basis, path) for basis in ("license_file", "inherited")
            ]
    scanned = scan_licenses(corpus(rows, SCHEMA))
    actual = scanned.select("repository", "license", "basis", "evidence_path")
    assert collect_rows(actual) == sort_rows(expected)


def test_detects_license_header_in_long_file(corpus):
    words = generate_prose(5, 2_000).split()
    noise_lines = [
        f"distribution conditions {' '.join(words[n::200])}" for n in range(200)
    ]
    body = "".join(
        f"\na = 1\nb = 2\nc = 3\n{line}\nd = 4\ne = 5\nf = 6\n" for line in noise_lines
    )
    # The copyright holder is fictional.
    third_clause = (
        "Neither the name of Nobody nor the\nnames of its contributors may be used to\n"
    )
    third_clause += (
        "endorse or promote products derived from this software without specific prior"
    )
    bsd = f"{LICENSE_VARIANTS['BSD-2-Clause'][0]}\n\n{third_clause} written permission."
    cases = [
        (APACHE + body, "Apache-2.0", "header"),
        (body + GPL + body, "GPL-3.0", "header"),
        ("\n".join([APACHE, "#", *noise_lines]), "Apache-2.0", "header"),
        (
            f"All rights reserved.{body}Copyright Nobody\n{APACHE}",
            "Apache-2.0",
            "header",
        ),
        (f"All rights reserved.\n\n{bsd}{body}", "BSD-3-Clause", "header"),
        (f"All rights reserved.{body}", "LicenseRef-Proprietary", "header"),
        (body, "MIT", "inherited"),
    ]
    rows = [(n, "r", f"{n}.py", text) for n, (text, _, _) in enumerate(cases)]
    scanned = scan_licenses(corpus([*rows, (None, "r", "LICENSE", MIT)], SCHEMA))
    actual = scanned.dropna(subset="doc_id").sort("doc_id").collect()
    assert [(row.license, row.basis) for row in actual] == [case[1:] for case in cases]


def test_single_matching_clause_does_not_identify_license_file(corpus):
    # These license terms are synthetic.
    terms = textwrap.indent(generate_prose(6, 2_000), "Further conditions: ")
    files = corpus(
        [(1, "r", "LICENSE", f"{terms}\nAppendix\nBundled\ncode\n{MIT}")], SCHEMA
    )
    assert scan_licenses(files).first().license == "NOASSERTION"


def test_detects_every_template_in_rewrapped_comment(corpus):
    def make_source(template: str) -> str:
        return textwrap.indent(textwrap.fill(template, 70), "// ") + "\nint main() {}\n"

    rows = [
        (n, "r", f"{n}.c", make_source(text)) for n, (_, text) in enumerate(TEMPLATES)
    ]
    scanned = scan_licenses(corpus(rows, SCHEMA)).sort("doc_id").collect()
    assert [row.license for row in scanned] == [name for name, _ in TEMPLATES]


def test_computes_tf_idf_cosine_similarity(spark, corpus):
    templates = [("Red", "red licence"), ("Blue", "blue licence")]
    files = corpus(
        [(n, "r", f"{n}.c", "red red licence terms") for n in range(5)], SCHEMA
    )
    scanned = scan_licenses(
        files, create_local_dataframe(spark, templates, "license string, text string")
    )
    # Document frequencies across the three distinct passages: "licence" 3, "red" 2, "terms" 1.
    idf_red = 1 + math.log(4 / 3)
    idf_terms = 1 + math.log(4 / 2)
    tf_red = 1 + math.log(2)
    cosine = (
        (tf_red * idf_red * idf_red + 1)
        / math.hypot(tf_red * idf_red, 1, idf_terms)
        / math.hypot(idf_red, 1)
    )
    assert collect_rows(scanned.select("license", "similarity").distinct()) == [
        ("Red", pytest.approx(cosine, abs=1e-6))
    ]
