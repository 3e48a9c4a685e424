"""Tests for license detection. All files, copyright holders and projects are fictional."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hashmark.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hashmark.llm.licenses import scan_licenses
from tests.llm.made_up import COLLIDING_COLUMN_NAMES, LONG_DOC_WORD_COUNT, prose
from tests.support.frames import collect_sorted_rows, collect_as_dict

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT Licence."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_every_template_in_comment_with_copyright_notice(frame):
    def make_source_file(license_text: str) -> str:
        lines = ["Copyright (c) 2021 Nobody Ltd", *license_text.strip().splitlines()]
        return (
            "".join(f"// {line.strip()}\n" for line in lines if line.strip())
            + "\nint x = 1;"
        )

    rows = [
        (n, f"src/{n}.c", make_source_file(license_text))
        for n, (_, license_text) in enumerate(TEMPLATES)
    ]
    licenses_by_id = collect_as_dict(
        scan_licenses(frame(FILES_SCHEMA, *rows)), "doc_id", "license"
    )
    assert licenses_by_id == {n: name for n, (name, _) in enumerate(TEMPLATES)}


def test_cosine_similarity_matches_reference_implementation(frame):
    templates = [("A", "license to use and use again"), ("B", "license to sell")]
    notice = "a license to use to use"

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_frequencies = Counter(
            term for _, license_text in templates for term in count_terms(license_text)
        )
        idf = {term: 1 + math.log(3 / (1 + n)) for term, n in doc_frequencies.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        w * compute_tfidf(templates[0][1]).get(term, 0)
        for term, w in compute_tfidf(notice).items()
    )
    licenses_df = scan_licenses(
        frame(FILES_SCHEMA, (1, "a.txt", notice)), templates=templates
    )
    assert collect_sorted_rows(licenses_df, "license", "cosine") == [
        ("A", pytest.approx(expected, abs=1e-6))
    ]


def test_files_inherit_from_nearest_recognized_license_file(frame):
    files_df = frame(
        FILES_SCHEMA,
        (1, "p/LICENSE", MIT),
        (2, "p/a/b/c.py", "x = 1"),
        (3, "p/vendor/COPYING.md", APACHE),
        (4, "./p//vendor/deep/d.py", None),
        (5, "p/vendor/e.py", "# SPDX-License-Identifier: MIT OR Zlib\n"),
        (6, "p/a/LICENSE.txt", "Ask us."),
        (7, "p/vendored/f.py", "She lost her driving licence in the snow last winter."),
        (8, "q/license.py", APACHE),
        (9, "q/g.py", ""),
    )
    assert collect_sorted_rows(
        scan_licenses(files_df), "doc_id", "license", "origin", "license_doc_id"
    ) == [
        (1, "MIT", "license_file", 1),
        (2, "MIT", "inherited", 1),
        (3, "Apache-2.0", "license_file", 3),
        (4, "Apache-2.0", "inherited", 3),
        (5, "MIT OR Zlib", "header", 5),
        (6, "MIT", "inherited", 1),
        (7, "MIT", "inherited", 1),
        (8, "Apache-2.0", "header", 8),
        (9, None, None, None),
    ]


def test_license_overrides_all_rights_reserved_and_ties_break_by_name_and_id(frame):
    files_df = frame(
        FILES_SCHEMA,
        (1, "a.c", f"Copyright 2020 Nobody. All rights reserved.\n{MIT}"),
        (2, "b.c", "Copyright 2020 Nobody. All rights reserved."),
        (3, "LICENSE-MIT", "Licensed under the MIT License"),
        (5, "LICENSE-APACHE", APACHE),
        (4, "COPYING", APACHE),
        (6, "c.c", "int c;"),
    )
    licenses_df = scan_licenses(files_df).filter("doc_id IN (1, 2, 6)")
    assert collect_sorted_rows(licenses_df, "doc_id", "license", "license_doc_id") == [
        (1, "MIT", 1),
        (2, ALL_RIGHTS_RESERVED, 2),
        (6, "Apache-2.0", 4),
    ]


def test_handles_edge_cases_and_empty_input(frame):
    duplicate_row = (4, "d/twice.txt", MIT)
    files_df = frame(
        FILES_SCHEMA,
        (1, None, MIT),
        (2, None, None),
        (3, "", f"{prose('long', LONG_DOC_WORD_COUNT)}\n{APACHE}"),
        (5, "ruled.txt", "-\n" * 200_000 + MIT),
        (6, "e/COPYING", "-\n" * 200_000 + MIT),
        (None, "LICENSE", MIT),
        duplicate_row,
        duplicate_row,
    ).withColumns(
        {
            name: lit("extra")
            for name in [*COLLIDING_COLUMN_NAMES, "license", "file", "directory"]
        }
    )
    assert collect_sorted_rows(scan_licenses(files_df), "doc_id", "license") == [
        (1, "MIT"),
        (2, None),
        (3, "Apache-2.0"),
        (4, "MIT"),
        (5, "MIT"),
        (6, "MIT"),
    ]
    assert collect_sorted_rows(scan_licenses(frame(FILES_SCHEMA))) == []
