"""Tests for block-max WAND, BM25 weights and benchmark contamination detection."""

import math
from collections import Counter

import numpy as np
import pytest

from tablecraft.literals import create_literal_df
from tablecraft.llm import queries
from tablecraft.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    split_items,
)
from tablecraft.llm.retrieval import InvertedIndex
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark items.
BENCHMARK = [
    (item_id, generate_text(("q", item_id), 24), generate_text(("a", item_id), 12))
    for item_id in range(6)
]


def get_benchmark_text(item_id):
    return " ".join(BENCHMARK[item_id][1:])


def make_contaminated_text(seed, text, n_prefix_words=70):
    return f"{generate_text((seed, 'before'), n_prefix_words)} {text} {generate_text((seed, 'after'), 90)}"


@pytest.fixture(scope="module")
def index(spark):
    edge_cases = [
        (7, None, None),
        (8, "", "yes"),
        (9, "too short", "to tell"),
        BENCHMARK[0],
    ]
    return BenchmarkIndex.build(
        create_literal_df(spark, BENCHMARK + edge_cases, BENCHMARK_SCHEMA)
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.25, 1.0, 2.5])
def test_block_max_wand_matches_exhaustive_search(block_size, threshold):
    rng = np.random.default_rng(block_size)
    posting_mask = rng.random((40, 150)) < 1 / np.arange(1, 41)[:, None]
    weights = posting_mask * np.ceil(rng.random(posting_mask.shape) ** 4 * 64) / 64
    query_mask = rng.random((30, 40)) < 0.3
    terms, items = np.nonzero(weights)
    inverted_index = InvertedIndex(
        terms.astype(np.uint64), items, weights[posting_mask], block_size
    )
    query_ids, query_terms = np.nonzero(query_mask)
    positions, term_ids = inverted_index.known(query_terms.astype(np.uint64))
    scores = query_mask @ weights
    expected = [(*pair, scores[pair]) for pair in zip(*np.nonzero(scores >= threshold))]
    actual = inverted_index.search(query_ids[positions], term_ids, threshold)
    assert expected and sorted(actual) == expected


def test_search_skips_low_weight_posting_blocks(monkeypatch):
    weights = np.append(np.full(999, 0.125), 1.0)
    inverted_index = InvertedIndex(
        np.zeros(1000, np.uint64), np.arange(1000), weights, block_size=100
    )
    calls, original_step = [], inverted_index._step
    monkeypatch.setattr(
        inverted_index, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    assert list(inverted_index.search(np.array([0]), np.array([0]), 0.5)) == [
        (0, 999, 1.0)
    ]
    assert len(calls) == 9 + 100


def test_posting_weights_match_normalized_bm25(table):
    texts = ["a b a b c", "a b d", "e f g h a b c"]
    bigram_counts = [Counter(zip(text.split(), text.split()[1:])) for text in texts]
    avg_length = sum(terms.total() for terms in bigram_counts) / len(texts)
    expected = []
    for terms in bigram_counts:
        weights = []
        for term, term_freq in terms.items():
            doc_freq = sum(term in doc_terms for doc_terms in bigram_counts)
            idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
            length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_length)
            weights.append(idf * term_freq * 2.2 / (term_freq + length_norm))
        expected += [(weight / sum(weights),) for weight in weights]
    benchmark_index = BenchmarkIndex.build(
        table([(0, text, None) for text in texts], BENCHMARK_SCHEMA)
    )
    assert_rows(benchmark_index.postings.select("weight"), expected)


def test_detects_benchmark_item_at_any_offset(documents, index):
    offsets = [*range(0, 200, 7), 50_000]
    docs = documents(
        [
            (
                offset,
                make_contaminated_text(offset, get_benchmark_text(1), offset),
                "aa",
            )
            for offset in offsets
        ]
    )
    matches = find_contamination(docs, index).drop("passage_start")
    assert_rows(
        matches, [(offset, 1, 1.0, 1.0, 1.0) for offset in offsets], tolerance=1e-6
    )


def test_question_and_answer_overlap_are_verified_separately(documents, index):
    words = get_benchmark_text(2).split()
    reversed_chunks = [
        " ".join(words[start : start + 3]) for start in range(33, -1, -3)
    ]
    texts = {
        1: ",\n".join(words).upper(),
        2: " ".join(words[:10] + ["changed"] + words[11:]),
        3: BENCHMARK[2][1],
        4: " ".join(words[:12]),
        5: " ".join(reversed_chunks),
        6: "yes too short to tell",
    }
    docs = documents(
        [
            (doc_id, make_contaminated_text(doc_id, text), "aa")
            for doc_id, text in texts.items()
        ]
    )
    matches = find_contamination(docs, index).select(
        "doc_id", "question_overlap", "answer_overlap"
    )
    assert_rows(matches, [(1, 1.0, 1.0), (2, 23 / 24, 1.0), (3, 1.0, 0.0)])


def test_sharded_index_matches_unsharded_results(documents, table):
    items = table(BENCHMARK, BENCHMARK_SCHEMA)
    rows = [
        (
            item_id,
            make_contaminated_text(item_id, get_benchmark_text(item_id)[:-20]),
            "aa",
        )
        for item_id in range(6)
    ]
    docs = documents([*rows, (9, generate_text(9, 99), "aa")])
    sharded_index = BenchmarkIndex.build(items, 80)
    expected = find_contamination(docs, BenchmarkIndex.build(items)).collect()
    assert (sharded_index.n_shards, len(expected)) == (3, 6)
    assert_rows(find_contamination(docs, sharded_index), expected)
    assert_rows(drop_contaminated(docs, sharded_index).select("doc_id"), [(9,)])


def test_drops_contaminated_rows_and_preserves_edge_cases(documents, index):
    contaminated_rows = [
        (None, get_benchmark_text(0), None),
        (9000, get_benchmark_text(3), "aa"),
    ]
    clean_docs = drop_contaminated(
        with_conflicting_columns(
            documents(make_edge_case_documents() + contaminated_rows)
        ),
        index,
    )
    assert_rows(
        clean_docs,
        with_conflicting_columns(documents(make_edge_case_documents())).collect(),
    )


def test_empty_corpus_or_benchmark_has_no_contamination(documents, table, index):
    assert find_contamination(documents([]), index).isEmpty()
    empty_index = BenchmarkIndex.build(table([], BENCHMARK_SCHEMA))
    assert (
        drop_contaminated(
            documents([(1, get_benchmark_text(0), "aa")]), empty_index
        ).count()
        == 1
    )


def test_splits_items_at_last_question_mark_or_final_third(table):
    benchmark = table(
        enumerate(["Why? How? So.", "a b\nc", "", None]), "item_id long, text string"
    )
    expected = [(0, "Why? How?", " So."), (1, "a b", "c"), (2, "", ""), (3, None, None)]
    assert_rows(split_items(benchmark), expected)


def test_contamination_report_has_one_row_per_document(spark, data_folder):
    data_folder(
        "benchmark",
        [(n, get_benchmark_text(n)) for n in range(3)],
        "item_id long, text string",
    )
    texts = [
        make_contaminated_text(1, f"{get_benchmark_text(0)} {get_benchmark_text(2)}"),
        generate_text(2, 500),
        None,
    ]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts, 1)]
    report = queries.contamination_report(
        spark, data_folder("documents", rows, DOCUMENT_SCHEMA)
    )
    assert_rows(
        report.select(report.columns[:3]), [(1, True, 2), (2, False, 0), (3, False, 0)]
    )
