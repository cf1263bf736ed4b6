"""The convolutional classifier and its thresholds. The insults are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from tablecraft.literals import create_literal_df
from tablecraft.llm import queries
from tablecraft.llm.text_cnn import CnnSettings, TextCnn
from tablecraft.llm.toxicity import (
    Calibration,
    ToxicityModel,
    TrainingSample,
    calibrate,
    drop_toxic,
    score_toxicity,
)
from tablecraft.sources.tables import load_table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_CNN_SETTINGS = CnnSettings(buckets=2**16, steps=200)

ROWS = [
    (
        n,
        f"{generate_text(n, 20)} {'grobnik' * (n % 5 == 0)} {generate_text(-n, 20)}",
        "aa",
    )
    for n in range(300)
]
LABEL_ROWS = [(n, 1, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_literal_df(spark, ROWS, DOCUMENT_SCHEMA)
    labels = create_literal_df(spark, LABEL_ROWS, LABEL_SCHEMA)
    return ToxicityModel.fit(docs, labels, settings=SMALL_CNN_SETTINGS)


def test_gradients_match_finite_differences():
    network = TextCnn(CnnSettings(buckets=64))
    rng = np.random.default_rng(0)
    network.embeddings = rng.normal(size=network.embeddings.shape)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    texts = pa.array([generate_text(seed, 9) for seed in range(4)])
    targets = np.array([0, 1, 1, 0])
    batch = network.hashed(texts)
    weight_grads, buckets, embedding_grads = network.gradients(
        batch, network.evidence[batch.values], targets
    )

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    for name, grad in weight_grads.items():
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=grad.shape) * (grad != 0)
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )
    base_loss = compute_loss()
    delta = 1e-7 * rng.normal(size=embedding_grads.shape)
    network.embeddings[buckets] += delta
    assert compute_loss() - base_loss == pytest.approx(
        (embedding_grads * delta).sum(), rel=1e-3
    )


def test_wide_convolution_filters_learn_word_order():
    labels = np.arange(1200) % 3 == 0
    phrases = np.where(labels, "you grobnik", "grobnik you")
    texts = pa.array(
        [
            f"{generate_text(n, 5)} {phrase} {generate_text(-n, 5)}"
            for n, phrase in enumerate(phrases)
        ]
    )
    network = TextCnn(CnnSettings(buckets=2**16))
    network.fit(texts[:900], labels[:900])
    assert ((network.probabilities(texts[900:]) >= 0.7) == labels[900:]).mean() > 0.95


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        generate_text(1, 30),
        "GROBNIK!",
        "",
        generate_text(2, 100_000) + " grobniks",
        generate_text(3, 40),
    ]
    batch_scores = model.network.probabilities(pa.array(texts))
    assert (batch_scores >= 0.7).tolist() == [False, True, False, True, False]
    individual_scores = [
        model.network.probabilities(pa.array([text]))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-4)


def test_training_is_invariant_to_partitioning_and_duplicates(model, table):
    duplicates = [(1000 + n, *ROWS[5][1:]) for n in range(200)]
    labels = table(LABEL_ROWS + [(row[0], 1, 1) for row in duplicates], LABEL_SCHEMA)
    docs = table(ROWS + duplicates, DOCUMENT_SCHEMA).repartition(5)
    retrained_model = ToxicityModel.fit(docs, labels, settings=SMALL_CNN_SETTINGS)
    assert np.array_equal(retrained_model.network.embeddings, model.network.embeddings)


def test_training_sample_respects_size_limits(documents, table, monkeypatch):
    fit_args = []
    monkeypatch.setattr(
        TextCnn, "fit", lambda _, texts, labels: fit_args.extend([texts, labels])
    )
    limits = TrainingSample(max_toxic=5, max_clean=100, max_bytes=4000)
    ToxicityModel.fit(
        documents(ROWS),
        table(LABEL_ROWS, LABEL_SCHEMA),
        limits,
        settings=SMALL_CNN_SETTINGS,
    )
    texts, labels = fit_args
    assert labels.sum() == 5
    assert 3500 < sum(map(len, texts.filter(~labels).to_pylist())) <= 4000


def test_calibration_minimizes_errors_per_language(table):
    scores = {
        "low": (0.105, 0.405),
        "high": (0.855, 0.955),
        "wide": (0.105, 0.955),
        None: (0, 0.2),
    }
    rows = [
        (lang, pair[label], bool(label))
        for lang, pair in scores.items()
        for label in (0, 1)
    ]
    rare_lang_rows = [("rare", 0.1, False), ("rare", 0.2, True)]
    scored_df = table(
        rows * 3 + rare_lang_rows, "lang string, score double, label boolean"
    )
    assert calibrate(scored_df, Calibration(min_examples=3)) == {
        "low": 0.4,
        "high": 0.86,
        "wide": 0.7,
    }


def test_language_affects_threshold_but_not_score(documents, model):
    strict_model = ToxicityModel(model.network, {"bb": 0.0}, 0.7)
    docs = documents([(1, "ka lo", "aa"), (2, "ka lo", "bb"), (3, "ka lo", None)])
    predictions = score_toxicity(docs, strict_model).orderBy("doc_id").collect()
    assert [row.toxic for row in predictions] == [False, True, False]
    assert len({row.score for row in predictions}) == 1


def test_drops_toxic_rows_and_preserves_edge_cases(documents, model):
    toxic_rows = [(None, "grobnik", None), (9000, "a grobnik", "zz")]
    clean_docs = drop_toxic(
        with_conflicting_columns(documents(make_edge_case_documents() + toxic_rows)),
        model,
    )
    assert_rows(
        clean_docs,
        with_conflicting_columns(documents(make_edge_case_documents())).collect(),
    )


def test_no_documents_are_flagged_without_training_data(documents, table):
    untrained_model = ToxicityModel.fit(
        documents([]), table([], LABEL_SCHEMA), settings=SMALL_CNN_SETTINGS
    )
    assert drop_toxic(documents(ROWS), untrained_model).count() == len(ROWS)
    assert score_toxicity(documents([]), untrained_model).isEmpty()


def test_toxicity_report_is_accurate_on_held_out_labels(spark, data_dir):
    report = queries.toxicity_report(spark, data_dir).where("held_out").drop("toxic")
    labeled_report = report.join(
        load_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = labeled_report.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.75 and positive_rates[0] < 0.03
