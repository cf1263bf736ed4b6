"""Tests for language identification using prediction by partial matching (PPM)."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablecraft.llm import queries
from tablecraft.llm.language_id import LanguageModel, identify_languages
from tablecraft.sources.tables import load_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [(n, generate_text(n, 40, lang), lang) for lang in SYLLABLES for n in range(8)]


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""

    def get_context_byte_pairs(sample):
        data = b"\xff" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            candidates = {
                symbol: n
                for symbol, n in counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded.update(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(documents, order):
    model = LanguageModel.fit(
        documents([*ROWS, (1, None, "aa"), (2, "zzz", None)]), order
    )
    texts = [generate_text("new", 30, lang) for lang in SYLLABLES] + [
        "",
        "k",
        "zzz\x00😀 kalo",
    ]
    training_corpora = [
        [text for _, text, doc_lang in ROWS if doc_lang == lang]
        for lang in sorted(SYLLABLES)
    ]
    expected = [
        [reference_code_length(corpus, text, order) for corpus in training_corpora]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("max_nodes", [300, 100_000])
def test_probabilities_sum_to_one_with_and_without_pruning(documents, max_nodes):
    model = LanguageModel.fit(documents(ROWS), max_nodes=max_nodes)
    assert sum(len(tree._nodes) for tree in model.trees.values()) <= max_nodes
    for context in (b"kal", b"sch", b"o n", b"???", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        totals = [
            np.exp2(-tree.code_lengths(ngrams)).sum() for tree in model.trees.values()
        ]
        assert totals == pytest.approx([1, 1, 1])


def test_prediction_uses_full_text_and_handles_edge_cases(documents):
    model = LanguageModel.fit(with_conflicting_columns(documents(ROWS)))
    multilingual_row = (
        1,
        f"{generate_text(0, 2000, 'aa')} {generate_text(0, 50_000, 'cc')}",
        "aa",
    )
    docs = with_conflicting_columns(
        documents([multilingual_row, *make_edge_case_documents()])
    )
    predictions = identify_languages(docs, model).collect()
    languages = {row.doc_id: row.lang_pred for row in predictions}
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (languages[1], languages[None]) == ("cc", "aa")
    assert {doc_id for doc_id, lang in languages.items() if lang == "und"} == {
        9000,
        9001,
        9002,
        9004,
    }


def test_language_ties_are_broken_alphabetically(documents):
    docs = documents([(1, "same", "zz"), (2, "same", "yy")])
    predictions = identify_languages(docs, LanguageModel.fit(docs)).select(
        "lang_pred", "score"
    )
    assert_rows(predictions, [("yy", 0.5)] * 2)


def test_language_is_undetermined_without_training_data(documents):
    model = LanguageModel.fit(documents([]))
    assert_rows(
        identify_languages(documents([(1, "text", "aa")]), model),
        [(1, "und", 0.0, None)],
    )
    assert identify_languages(documents([]), model).isEmpty()


def test_language_report_is_accurate_on_held_out_documents(spark, data_dir):
    report = queries.language_report(spark, data_dir).filter("held_out")
    labeled_report = report.join(load_table(spark, data_dir, "documents"), "doc_id")
    assert labeled_report.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95
