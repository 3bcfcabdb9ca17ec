"""Property tests for winnowing and alignment, and scan tests on texts with known licenses."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm import queries
from shelfwise.llm.alignment import GAP, MATCH, MISMATCH, align, winnow
from shelfwise.llm.license_templates import COMMON_LICENSES, Template
from shelfwise.llm.licenses import scan_licenses
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=14)


def collect_license_matches(spark, texts, *args):
    results = scan_licenses(documents(spark, enumerate(texts)), *args)
    return [row.matches for row in results.orderBy("doc_id").collect()]


def strip_template_braces(template):
    return template.wording.replace("{", "").replace("}", "")


@given(SYMBOLS, st.integers(1, 5))
def test_winnow_selects_minimum_hash_in_every_window(hashes, window):
    positions = winnow(np.array(hashes), window).tolist()
    for start in range(max(len(hashes) - window + 1, 1)):
        fingerprints = [
            hashes[pos] for pos in positions if start <= pos < start + window
        ]
        assert min(fingerprints) == min(hashes[start : start + window])


@given(SYMBOLS, SYMBOLS, st.integers(-5, 8), st.integers(0, 15))
def test_banded_alignment_score_matches_full_dp_table(pattern, text, diagonal, band):
    table = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        if abs(j - i - diagonal) <= band:
            pair_score = table[i, j] + (MATCH if pattern[i] == text[j] else MISMATCH)
            table[i + 1, j + 1] = max(
                0, pair_score, table[i, j + 1] + GAP, table[i + 1, j] + GAP
            )
    score, pairs = align(np.array(pattern), np.array(text), diagonal, band)
    assert score == table.max() <= MATCH * len(pairs)
    assert (
        all(pattern[i] == text[j] for i, j in pairs)
        and (np.diff(pairs, axis=0) > 0).all()
    )


def test_each_license_matches_only_its_own_template(spark):
    rng = random.Random(8)
    texts = [
        f"{random_text(rng, 9)} {strip_template_braces(t).upper()} {random_text(rng, 9)}"
        for t in COMMON_LICENSES
    ]
    actual = [
        [(m.license, m.coverage) for m in matches]
        for matches in collect_license_matches(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in COMMON_LICENSES]


def test_edited_text_has_partial_coverage_and_exact_spans(spark):
    template = Template("Own", "you may copy and share this work but never {sell} it")
    text = "Été 🙂: You may copy, and share “my own” work but never sell it."
    (match,), missing_keyword_matches = collect_license_matches(
        spark, [text, text.replace("sell", "lend")], [template]
    )
    assert (match.matched_words, match.coverage) == (10, 10 / 11)
    assert [text[span.start : span.end] for span in match.spans] == [
        "You may copy, and share",
        "work but never sell it",
    ]
    assert (match.start, match.end) == (
        7,
        len(text) - 1,
    ) and missing_keyword_matches == []


def test_handles_multiple_notices_near_misses_and_long_text(spark):
    mit_words = strip_template_braces(COMMON_LICENSES[0]).split()
    texts = [
        "All rights reserved. " * 3 + "Released under the MIT License.",
        "Released under the Beerware License. Some rights reserved. Licensed under CC",
        "BY 4.0",
        " ".join(mit_words[:60]),
        random_text(random.Random(9), 100_000)
        + " ".join(["", *mit_words[:70], *mit_words[90:]]),
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    actual = [
        [match.license for match in matches]
        for matches in collect_license_matches(spark, texts)
    ]
    assert actual == [[all_rights_reserved] * 3 + ["MIT"], [], [], [], ["MIT"]]


def test_handles_edge_case_rows_and_rejects_invalid_templates(spark):
    actual = scan_licenses(documents(spark, edge_case_rows(5))).collect()
    assert actual == [(doc_id, []) for doc_id, _ in edge_case_rows(5)]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [Template("Short", "too short")])


def test_query_finds_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = (
        (n, [name for notice, name in notices.items() if notice in text])
        for n, text in rows
    )
    actual = (
        queries.license_scan(spark, sample_dir).select("doc_id", "license").collect()
    )
    assert set(actual) == {
        (doc_id, name) for doc_id, names in expected for name in names or [None]
    }
