import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    generate_prose,
)
from tests.support import read_table_rows
from tillwire.llm import jobs
from tillwire.llm.license_templates import TEMPLATES, Template
from tillwire.llm.licenses import WINNOW_WINDOW, align, scan_licenses, winnow

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def scan(spark, texts: list, *scan_args) -> list[list]:
    return collect_ordered_by_id(
        scan_licenses(create_docs_df_from_texts(spark, texts), *scan_args), "licenses"
    )


@given(SEQUENCES, SEQUENCES, st.integers(-4, 8), st.integers(0, 20))
def test_alignment_matches_reference_banded_smith_waterman(
    template, words, diagonal, band
):
    dp = {}
    for i, j in np.ndindex(len(template), len(words)):
        if abs(j - i - diagonal) <= band:
            diagonal_score = dp.get((i - 1, j - 1), 0) + (
                2 if template[i] == words[j] else -1
            )
            dp[i, j] = max(
                0, diagonal_score, dp.get((i - 1, j), 0) - 1, dp.get((i, j - 1), 0) - 1
            )
    score, match_positions = align(np.array(template), np.array(words), diagonal, band)
    assert score == max(dp.values(), default=0) <= 2 * len(match_positions)
    template_iter = iter(template)
    assert (
        all(words[position] in template_iter for position in match_positions)
        and (np.diff(match_positions) > 0).all()
    )


@given(st.lists(st.integers(0, 99), min_size=1))
def test_winnowing_selects_a_hash_from_every_window(hashes):
    selected_indices = winnow(np.array(hashes))
    assert np.diff([-1, *selected_indices, len(hashes)]).max() <= WINNOW_WINDOW


def test_detects_every_template_with_correct_license_and_span(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 20, 'east')} 🙂\n{template.text.upper()}\n{generate_prose(rng, 20)}"
        for template in TEMPLATES
    ]
    for template, text, (finding,) in zip(
        TEMPLATES, texts, scan(spark, texts), strict=True
    ):
        ((start, end),) = finding.spans
        assert (finding.license, finding.coverage) == (template.license, 1)
        assert text[start:end] == template.text.upper().rstrip("./")


def test_edited_license_reports_partial_coverage_and_matched_spans(spark):
    words = [f"w{i}" for i in range(100)]
    excerpts = [" ".join(words[:30]), " ".join(words[30:50]), " ".join(words[61:90])]
    text = f"é {excerpts[0]} (some added words) {excerpts[1]} changed {excerpts[2]} end"
    (finding,), low_coverage_findings = scan(
        spark, [text, excerpts[0]], [Template("Made-Up", " ".join(words))]
    )
    assert (
        finding.coverage == 0.79
        and [text[start:end] for start, end in finding.spans] == excerpts
    )
    assert low_coverage_findings == []


def test_detects_all_notices_in_long_text_and_ignores_near_misses(spark):
    long_text = (
        "“All rights reserved” " * 3
        + generate_prose(random.Random(2), 3000) * 100
        + " Licensed under CC BY 4.0"
    )
    near_misses = [
        "Released under the Moon License.",
        "All rights are discussed.",
        "Licensed under CC BY-XY 4.0",
    ]
    long_text_findings, *other_findings = scan(
        spark, [long_text, *near_misses, *EDGE_CASE_TEXTS]
    )
    assert [finding.license for finding in long_text_findings] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["CC-BY-4.0"]
    assert not any(other_findings)


def test_breaks_ties_by_template_order_and_rejects_short_templates(spark):
    ((finding,),) = scan(
        spark,
        ["use it freely"],
        [Template("B", "Use it freely"), Template("A", "use it, freely")],
    )
    assert finding.license == "B" and scan(spark, ["use it freely"], []) == [[]]
    with pytest.raises(ValueError, match="3 words"):
        scan(spark, [], [Template("A", "too short")])


def test_detects_licenses_in_sample_documents(spark, sample):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    expected = {
        (row["doc_id"], license_id)
        for row in read_table_rows(sample, "documents")
        for license_id in [
            license_id
            for keyword, license_id in license_by_keyword.items()
            if keyword in row["text"]
        ]
        or [None]
    }
    actual = {row[:2] for row in jobs.scan_document_licenses(spark, sample).collect()}
    assert {doc_id for doc_id, _ in actual} == {doc_id for doc_id, _ in expected}
    assert (
        all(license_id is None for _, license_id in actual - expected)
        and len(expected - actual) <= 2
    )
