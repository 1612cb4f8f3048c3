"""Test license scanning on known notices, and winnowing and alignment against reference results."""

from importlib.resources import files

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from opsflow.llm.license_templates import (
    BSD_TWO_CLAUSES,
    ISC,
    MIT,
    TEMPLATES,
    UNLICENSE,
)
from opsflow.llm.licenses import extend, scan_licenses, winnow
from tests.llm import corpus
from tests.support import assert_rows, table_rows


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
@settings(deadline=None)
def test_winnowing_keeps_the_minimum_of_every_window(grams):
    windows = [range(start, start + 4) for start in range(len(grams) - 3)]
    expected = {min(window, key=lambda n: (grams[n], -n)) for window in windows}
    assert set(winnow(np.array(grams), 4)) == expected


def test_alignment_spans_only_gaps_within_band_width():
    template = list(range(20))
    text = [*template[:5], -1, -1, -1, *template[5:11], -1, *template[12:], -1]
    assert extend(template, text, 3) == (23, [n for n in template if n != 11])
    assert extend(template, text, 2) == (5, [0, 1, 2, 3, 4])
    assert extend(template, [], 2) == extend([], text, 2) == (0, [])


def test_every_template_matches_its_own_license(spark):
    license_texts = [
        template.text.replace("{", "").replace("}", "") for template in TEMPLATES
    ]
    docs_df = corpus.make_documents(
        spark, [(n, f"Ü😀 {text.upper()} w1") for n, text in enumerate(license_texts)]
    )
    expected = [
        (n, template.license, 3, 3 + len(text.rstrip("./")), 1.0)
        for n, (template, text) in enumerate(zip(TEMPLATES, license_texts, strict=True))
    ]
    assert_rows(scan_licenses(docs_df).drop("n_matched"), expected)


def test_grant_without_disclaimer_is_a_partial_match(spark):
    grants = {"ISC": ISC, "BSD-2-Clause": BSD_TWO_CLAUSES, "Unlicense": UNLICENSE}
    matches = sorted(
        scan_licenses(
            corpus.make_documents(spark, enumerate(grants.values()))
        ).collect()
    )
    assert [(row.license, row.end + 1) for row in matches] == [
        (k, len(v)) for k, v in grants.items()
    ]
    assert all(0.2 < row.coverage < 0.5 for row in matches)


def test_detects_full_span_of_each_long_license_in_one_document(spark):
    text, expected = "", []
    for name in ("GPL-2.0", "LGPL-2.1", "LGPL-3.0", "GPL-3.0", "Apache-2.0", "MPL-2.0"):
        license_text = (
            (files("opsflow.llm") / "license_texts" / f"{name}.txt").read_text().strip()
        )
        expected.append(
            (0, name, len(text), len(text + license_text.rstrip(".!>")), 1.0)
        )
        text += f"{license_text}\n\n"
    assert_rows(
        scan_licenses(corpus.make_documents(spark, [(0, text)])).drop("n_matched"),
        expected,
    )


def test_handles_edited_licenses_near_misses_and_edge_case_rows(spark):
    edited = (
        MIT.replace("\n", "\n * ")
        .replace("THE AUTHORS", "SOME MADE-UP COMPANY")
        .replace("free of charge,", "")
    )
    rows = [
        (1, edited),
        (2, "Released under the Imaginary License. All rights are ours."),
        (3, MIT[:300]),
        *[(None, "All rights reserved. " * 3)] * 2,
        (5, f"{corpus.generate_text(5, 30_000)} Licensed under CC BY-NC 4.0."),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, rows + corpus.edge_case_rows())
    )
    matches = scan_licenses(docs_df).collect()
    assert sorted(row.start for row in matches if row.doc_id is None) == [
        0,
        0,
        21,
        21,
        42,
        42,
    ]
    mit_match, cc_match = sorted(row for row in matches if row.doc_id)
    assert (
        mit_match[:4] == (1, "MIT", 0, len(edited) - 1)
        and 0.95 < mit_match.coverage < 1
    )
    assert (cc_match.license, cc_match.end) == ("CC-BY-NC-4.0", len(rows[-1][1]) - 1)
