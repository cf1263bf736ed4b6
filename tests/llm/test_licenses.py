"""Tests for license notice detection, SPDX tags and license expressions."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablecraft.llm import queries
from tablecraft.llm.license_expressions import ExpressionError, evaluate, parse
from tablecraft.llm.licenses import NOTICES, RESTRICTIONS, LicenseScanner, scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LICENSE_SCORES = {"a": 0.1, "b": 0.4, "c": 0.8}
EXPRESSION_TREES = st.recursive(
    st.sampled_from(list(LICENSE_SCORES)),
    lambda tree: st.tuples(tree, st.sampled_from(["and", "or"]), tree),
)


def evaluate_license_expression(text):
    return evaluate(parse(text), lambda name: LICENSE_SCORES.get(name, 1.0))


def scan(text):
    return LicenseScanner(NOTICES, RESTRICTIONS).scan(text.encode())


@pytest.mark.parametrize(
    ("text", "canonical", "restriction"),
    [
        ("a or b and c", "a OR b AND c", 0.1),
        ("(a or b) and c", "(a OR b) AND c", 0.8),
        ("((c)) with x and b", "c WITH x AND b", 0.6),
        ("b */ or a", "b", 0.4),
        ("b applies or a", "b", 0.4),
        ("c\nor a", "c", 0.8),
    ],
)
def test_parser_respects_operator_precedence_and_terminators(
    text, canonical, restriction
):
    assert evaluate_license_expression(text)[:2] == (
        canonical,
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "text", ["", "or a", "a and", "(a or b", "()", "(a or b) with x"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ExpressionError):
        evaluate_license_expression(text)


@given(EXPRESSION_TREES)
def test_evaluation_matches_recursive_reference(tree):
    def serialize(node):
        return node if isinstance(node, str) else f"({' '.join(map(serialize, node))})"

    def evaluate_node(node):
        if isinstance(node, str):
            return LICENSE_SCORES[node]
        return {"and": max, "or": min}[node[1]](
            evaluate_node(node[0]), evaluate_node(node[2])
        )

    actual = evaluate_license_expression(serialize(tree))
    assert (
        actual.restriction
        == evaluate_node(tree)
        == evaluate_license_expression(actual.text.lower()).restriction
    )


def test_scan_evaluates_spdx_tags_and_reports_word_offsets():
    actual = scan(
        "é x\n// SPDX-License-Identifier: (MIT OR GPL-3.0-or-later) AND CC-BY-SA-4.0\n"
        "<!-- spdx-license-identifier: Apache-2.0 WITH LLVM-exception -->"
    )
    assert [(tag["word"], tag["expression"]) for tag in actual["tags"]] == [
        (2, "(mit OR gpl-3.0-or-later) AND cc-by-sa-4.0"),
        (18, "apache-2.0 WITH llvm-exception"),
    ]
    assert (actual["labels"], actual["restriction"]) == (
        ["apache-2", "cc-by-sa", "gpl", "mit"],
        0.6,
    )


@pytest.mark.parametrize("rest", ["", "MIT OR", "LicenseRef-Own"])
def test_malformed_or_unknown_spdx_tag_is_most_restrictive(rest):
    assert scan(f"SPDX-License-Identifier: {rest}")["restriction"] == 1.0


def test_license_report_matches_naive_phrase_search(spark, data_folder):
    fragments = ["Under the MIT License.", "apache-license, VERSION 2.0", "cc by nc"]
    fragments += ["cc by", "ncé", "é"]
    rng = random.Random(3)
    texts = [rng.choice(" \n_").join(rng.choices(fragments, k=6)) for _ in range(60)]
    texts.append(generate_text(0, 30_000) + " CC BY-NC")
    rows = [
        *((doc_id, text, "aa") for doc_id, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]

    def build_expected_row(doc_id, text, _):
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (start, NOTICES[phrase])
            for phrase in queries.BASE_PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        offsets = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        offset_range = min(offsets, default=None), max(offsets, default=None)
        return doc_id, len(words), len(matches), *offset_range, ",".join(labels)

    report = queries.license_report(
        spark, data_folder("documents", rows, DOCUMENT_SCHEMA)
    )
    assert_rows(
        report.select(report.columns[:6]), [build_expected_row(*row) for row in rows]
    )
    assert report.filter("labels != base_labels OR score NOT BETWEEN 0 AND 1").isEmpty()


def test_scan_licenses_handles_conflicting_columns_and_empty_input(documents):
    docs = with_conflicting_columns(documents([(1, "All rights reserved.", None)]))
    assert scan_licenses(docs).first().labels == ["all-rights-reserved"]
    assert scan_licenses(documents([])).isEmpty()
