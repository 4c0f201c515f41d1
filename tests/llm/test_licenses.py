"""Tests for license detection and inheritance. All repositories, authors and files are synthetic."""

import random
import re
import textwrap

import pytest

from curbside.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from curbside.llm.licenses import UNRECOGNISED, TemplateIndex, scan_licenses
from tests.llm.corpora import collect_by_id, random_text, read_texts

FILES = "doc_id long, repo string, path string, text string"

RECORDED_NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "MIT License": "MIT",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "All rights reserved": ALL_RIGHTS_RESERVED,
}


def license_text(license_id: str, prefix: str = "") -> str:
    """Return the license's longest template, rewrapped with `prefix` on each line."""
    text = max(
        (text for template_id, text in TEMPLATES if template_id == license_id), key=len
    )
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 60), prefix)


def test_sparse_cosine_matches_brute_force_and_every_match_has_anchor():
    index = TemplateIndex(TEMPLATES, 0.7)
    rng = random.Random(1)
    num_matches = 0
    vectors = [index.vector(text) for _, text in TEMPLATES]
    for license_id, template in TEMPLATES:
        assert index.match(template) == (license_id, 1.0)
        for _ in range(10):
            text = " ".join(word for word in template.split() if rng.random() < 0.75)
            query = index.vector(text)
            best_score = max(
                sum(query[term] * vector.get(term, 0) for term in query)
                for vector in vectors
            )
            if best_score < 0.7:
                assert index.match(text) is None
                continue
            num_matches += 1
            assert index.match(text)[1] == pytest.approx(best_score)
            assert re.search(index.anchor_pattern, text.lower())
    assert num_matches > 300


def test_detects_exactly_the_expected_notices_in_sample_documents(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    actual = collect_by_id(
        scan_licenses(docs_df.selectExpr("*", "source AS repo", "lang AS path")),
        "license",
    )
    expected = {
        doc_id: next(
            (
                license_id
                for notice, license_id in RECORDED_NOTICES.items()
                if notice in text
            ),
            None,
        )
        for doc_id, text in read_texts(data_dir).items()
    }
    assert set(expected.values()) == {None, *RECORDED_NOTICES.values()}
    assert actual == expected


def test_distinguishes_similar_licenses_in_comment_headers(spark):
    copyright_header = "# Copyright (c) 2020 Example Ltd. All rights reserved.\n#\n"
    similar_licenses = [
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
        "MIT",
        "BSD-2-Clause",
    ]
    texts = {
        name: f"{copyright_header}{license_text(name, '# ')}\n\nprint(1)"
        for name in similar_licenses
    }
    texts["BSD-3-Clause"] = (
        f"{texts['BSD-2-Clause']}\n\n{license_text('BSD-3-Clause', ' * ')}"
    )
    texts["Apache-2.0 AND MIT"] = (
        f"{license_text('MIT')}\n\n{random_text(1, 9000)}\n\n{license_text('Apache-2.0')}"
    )
    texts["MPL-2.0"] = (
        "int a;\n// SPDX-License-Identifier: MPL-2.0\nint b = a + some_other_thing;"
    )
    texts[ALL_RIGHTS_RESERVED] = copyright_header
    texts[None] = "The pilot showed a license.\n\nThis version is released in public."
    files_df = spark.createDataFrame(
        [(i, "r", "a.c", text) for i, text in enumerate(texts.values())], FILES
    )
    assert collect_by_id(scan_licenses(files_df), "license") == dict(enumerate(texts))


def test_inherits_from_nearest_license_file_in_same_repository(spark, any_size):
    cases = [
        ("r", "LICENSE", license_text("MIT"), ("MIT", "license_file", None)),
        ("r", "main.c", None, ("MIT", "inherited", "")),
        ("r", "/lib/./deep//x.c", "", ("Apache-2.0 AND ISC", "inherited", "lib")),
        (
            "r",
            "lib/LICENSE-APACHE",
            license_text("Apache-2.0"),
            ("Apache-2.0", "license_file", None),
        ),
        ("r", "lib/licence.md", license_text("ISC"), ("ISC", "license_file", None)),
        ("r", "lib/own.c", license_text("GPL-3.0"), ("GPL-3.0", "notice", None)),
        ("r", "library/license.py", "code", ("MIT", "inherited", "")),
        (
            "r",
            "lib/private/COPYING",
            "Ask first.",
            (UNRECOGNISED, "license_file", None),
        ),
        ("r", "lib/private/y.c", "code", (UNRECOGNISED, "inherited", "lib/private")),
        ("r", None, "code", (None, "none", None)),
        ("other", "lib/z.c", "code", (None, "none", None)),
        (None, "a/COPYING", license_text("GPL-2.0"), ("GPL-2.0", "license_file", None)),
        (None, "a/b/c", "code", ("GPL-2.0", "inherited", "a")),
    ]
    files_df = spark.createDataFrame(
        [(i, *case[:3]) for i, case in enumerate(cases)], FILES
    )
    actual = collect_by_id(scan_licenses(files_df), "license", "origin", "license_dir")
    assert actual == {i: case[3] for i, case in enumerate(cases)}
