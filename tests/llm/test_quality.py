"""Tests for text quality signals, binomial confidence bounds and cutoff calibration."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import queries
from tablecraft.llm.binomial import clopper_pearson_upper_bound
from tablecraft.llm.quality import QualityFilter, RiskLimit, Rule
from tablecraft.llm.quality_signals import text_counts
from tablecraft.sources.tables import load_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def make_text_with_symbols(n_symbols):
    return generate_text(0, 20) + "#" * n_symbols


@pytest.fixture
def calibrated(documents, table):
    """Return a factory that calibrates a filter from row counts per (lang, n_symbols, quality)."""

    def calibrate(counts, **options):
        doc_specs = list(enumerate(Counter(counts).elements()))
        docs = documents(
            [
                (n, make_text_with_symbols(n_symbols), lang)
                for n, (lang, n_symbols, _) in doc_specs
            ]
        )
        labels = table(
            [(n, quality, 0) for n, (_, _, quality) in doc_specs], LABEL_SCHEMA
        )
        return QualityFilter.calibrate(
            with_conflicting_columns(docs), labels, **options
        )

    return calibrate


def test_text_counts_match_python_reference(spark, data_folder):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "É😀#",
        "\xa0",
        "a b c d e f\n",
        "\x0b",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["a " * 5, "a " * 6, "word " * 30_000]
    texts.append(
        f"{generate_text(0, 9)} {generate_text(1, 30_000)} {generate_text(0, 7)}"
    )
    rows = [
        *((doc_id, text, "aa") for doc_id, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]

    def build_expected_row(doc_id, text, _):
        word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
        words = word_pattern.findall(text or "")
        lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeat_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        failed = len(words) < 10 or 100 * len(repeat_positions) > 20 * len(words)
        counts = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        return (
            doc_id,
            *counts,
            len(lines) - len(set(lines)),
            len(repeat_positions),
            failed,
            not failed,
            "",
        )

    data_folder("labels", [], LABEL_SCHEMA)
    report = queries.quality_report(
        spark, data_folder("documents", rows, DOCUMENT_SCHEMA)
    )
    assert_rows(report, [build_expected_row(*row) for row in rows])


def test_ngram_hash_collisions_are_not_counted_as_repeats(documents):
    """With this many distinct n-grams, about ten pairs collide on the 32-bit sort key."""
    docs = documents([(1, " ".join(map(str, [*range(300_000), *range(6)])), "aa")])
    assert docs.select(text_counts("text").n_repeat_words).first()[0] == 12


def test_counts_characters_by_unicode_category(documents):
    text = "aA éÉ яЯ ǅ日 e\u0301 1½ #<😀\xa0\x85\t\r\n"
    categories = [unicodedata.category(char) for char in text if char not in " \t\r\n"]
    counts = documents([(1, text, "aa")]).select(text_counts("text")).first()[0]
    assert counts.n_upper == categories.count("Lu")
    assert counts.n_non_letters == sum(
        category[0] not in "LM" for category in categories
    )
    assert (counts.n_words, counts.word_chars, counts.n_symbols) == (
        7,
        len(categories),
        2,
    )


def test_binomial_tail_at_upper_bound_equals_alpha(table):
    cases = table(
        [(0, 59), (3, 100), (40, 3000), (900, 1000), (5, 5)], "k long, n long"
    )
    for k, n, bound in cases.select(
        "*", clopper_pearson_upper_bound(cases.k, cases.n, F.lit(0.01))
    ).collect():
        rate = Fraction(bound)
        tail = sum(
            float(math.comb(n, i) * rate**i * (1 - rate) ** (n - i))
            for i in range(k + 1)
        )
        assert rate == 1 if k == n else tail == pytest.approx(0.01, 1e-5)


@pytest.mark.usefixtures("joining")
def test_cutoffs_respect_false_rejection_limit_per_stratum(calibrated, documents):
    quality_filter = calibrated(
        {
            ("prose", 0, 1): 200,
            ("prose", 10, 0): 50,
            ("code", 0, 1): 194,
            ("code", 10, 1): 6,
            ("code", 10, 0): 50,
            ("code", 30, 0): 50,
            ("rare", 0, 1): 20,
            ("rare", 30, 0): 50,
        }
    )
    levels = {row.stratum: row for row in quality_filter.levels.collect()}
    assert levels["prose"].cutoffs.symbols < 0.5 <= levels["code"].cutoffs.symbols < 1.5
    assert levels["code"].false_rejection_bound == pytest.approx(
        1 - (0.05 / 3) ** (1 / 200)
    )
    assert levels[None].level == 0

    cases = [
        ("prose", 10),
        ("code", 10),
        ("code", 30),
        ("rare", 30),
        ("new", 30),
        (None, 30),
    ]
    docs = documents(
        [
            (n, make_text_with_symbols(n_symbols), lang)
            for n, (lang, n_symbols) in enumerate(cases)
        ]
    )
    rejected_docs = (
        quality_filter.judge(docs).where("NOT kept").select("doc_id", "broken_rules")
    )
    assert_rows(rejected_docs, [(0, "symbols"), (2, "symbols")])


def test_more_strata_require_more_labels_per_stratum(calibrated):
    def calibrate_levels(languages):
        counts = {(lang, *spec): 60 for lang in languages for spec in ((0, 1), (30, 0))}
        quality_filter = calibrated(counts, limit=RiskLimit(min_good=1))
        return [row.level for row in quality_filter.levels.collect()]

    assert calibrate_levels(["aa"]) > [0]
    assert calibrate_levels(["aa", "bb"]) == [0, 0]


def test_small_strata_are_pooled_and_value_at_cutoff_passes(calibrated, documents):
    counts = {
        (lang, *spec): 25 for lang in ("aa", "bb", None) for spec in ((0, 1), (30, 0))
    }
    quality_filter = calibrated(
        counts, rules=[Rule("symbols", "n_symbols", "n_words", 0.5, 0.5)]
    )
    rows = [
        (1, make_text_with_symbols(10), "new"),
        (2, make_text_with_symbols(11), "new"),
        *make_edge_case_documents(),
    ]
    accepted_docs = quality_filter.keep(with_conflicting_columns(documents(rows)))
    assert_rows(
        accepted_docs,
        with_conflicting_columns(documents([rows[0], *rows[-3:]])).collect(),
    )


def test_empty_input_returns_no_rows(calibrated, documents):
    assert calibrated({}).keep(documents([])).isEmpty()


def test_quality_report_is_accurate_without_python_udfs(spark, data_dir):
    report = queries.quality_report(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", report._jdf.queryExecution().toString())
    labeled_report = report.where("NOT base_failed").join(
        load_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = labeled_report.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
