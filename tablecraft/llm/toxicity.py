"""Document toxicity scoring and filtering with per-language thresholds.

The network is trained on a bounded sample of the labelled documents, with text as its only input.
Thresholds are calibrated in Spark on the scores of all held-out labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.execution import collect_bounded
from tablecraft.llm.lookups import join_binary_labels
from tablecraft.llm.text_cnn import CnnSettings, TextCnn
from tablecraft.workspace import materialize_as_parquet

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100

MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class TrainingSample:
    """Per-class limits on the training sample's text count and total bytes. Texts are not truncated.

    One in ``reserved_one_in`` texts is always held out, so that some remain for calibration.
    """

    max_toxic: int = 2_000
    max_clean: int = 6_000
    max_bytes: int = 24 * 2**20
    reserved_one_in: int = 8


@dataclass(frozen=True)
class Calibration:
    """Settings for choosing the per-language threshold with the lowest misclassification cost.

    A false negative costs 1 and a false positive costs ``false_alarm_cost``. Ties go to the
    threshold closest to ``default``. Null languages and languages with fewer than ``min_examples``
    in either class use the default.
    """

    default: float = 0.7
    false_alarm_cost: float = 1.0
    min_examples: int = 10


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and its per-language thresholds."""

    network: TextCnn
    thresholds: dict[str, float]
    default_threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
        calibration: Calibration = Calibration(),
        settings: CnnSettings = CnnSettings(),
    ) -> ToxicityModel:
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Texts are sampled by hash and deduplicated, so duplicates can neither dominate the sample
        nor leak into calibration, and the model is independent of input partitioning. Unless both
        classes are present, the model flags nothing as toxic.
        """
        examples = join_binary_labels(
            docs.select("doc_id", "text", "lang"), labels, "toxic"
        )
        examples = examples.withColumn("draw", F.xxhash64("text"))
        is_train = _in_sample(examples, sample)
        train_set = examples.filter(is_train).select("label", "draw", "text").distinct()
        train_table = train_set.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )
        network = TextCnn(settings)
        network.fit(
            train_table["text"].combine_chunks(), train_table["label"].to_numpy()
        )
        holdout_set = examples.filter(~is_train).withColumn(
            "score", _score(network, "text")
        )
        return cls(network, calibrate(holdout_set, calibration), calibration.default)

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity score of the full text, from 0 to 1."""
        return _score(self.network, text_col)

    def threshold(self, lang_col: str = "lang") -> Column:
        """Return the minimum score at which a document is flagged as toxic in its language."""
        map_literals = [
            F.lit(value) for item in self.thresholds.items() for value in item
        ]
        threshold_map = F.create_map(*map_literals).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(threshold_map, F.col(lang_col)),
            F.lit(self.default_threshold),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score``, ``threshold`` and ``toxic`` flag.

    The threshold is inclusive. Null texts are scored as empty, and long texts are not truncated.
    Each input row produces one output row, even if its id is null or duplicated.
    """
    score = model.score().alias("score")
    threshold = model.threshold().alias("threshold")
    scored = docs.select("doc_id", score, threshold)
    return scored.withColumn("toxic", F.col("score") >= F.col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return docs.filter(model.score() < model.threshold())


def calibrate(
    scored: DataFrame, calibration: Calibration = Calibration()
) -> dict[str, float]:
    """Select per-language thresholds from ``lang``, ``score`` and boolean ``label`` columns."""
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    class_counts = F.count_if("label").alias("toxic"), F.count_if(
        ~F.col("label")
    ).alias("clean")
    histogram = (
        scored.filter(F.col("lang").isNotNull())
        .groupBy("lang", score_bin)
        .agg(*class_counts)
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    false_negative_cost = F.when(F.col("step") < F.col("cut"), F.col("toxic"))
    costs = candidates.groupBy(
        "lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(
            false_negative_cost.otherwise(F.col("clean") * calibration.false_alarm_cost)
        ).alias("cost"),
        F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
    )
    rank_window = Window.partitionBy("lang").orderBy(
        "cost", F.abs(F.col("threshold") - calibration.default), "threshold"
    )
    eligible = costs.filter(F.col("examples") >= calibration.min_examples)
    best = eligible.withColumn("rank", F.row_number().over(rank_window)).filter(
        "rank = 1"
    )
    return dict(
        collect_bounded(best.select("lang", "threshold"), MAX_LANGUAGES, "languages")
    )


def _score(network: TextCnn, text_col: str) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return toxicity(text_col)


def _in_sample(examples: DataFrame, sample: TrainingSample) -> Column:
    """Build the training sample predicate, using each class's highest hash cutoff within limits."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    is_eligible = (F.pmod("draw", F.lit(sample.reserved_one_in)) > 0) & (
        text_bytes <= sample.max_bytes
    )
    candidates = (
        examples.filter(is_eligible)
        .select("label", "draw", text_bytes.alias("size"))
        .distinct()
    )
    candidates = materialize_as_parquet(candidates, "draws")
    is_selected = F.lit(False)
    for label, limit in ((True, sample.max_toxic), (False, sample.max_clean)):
        in_class = F.col("label") == label
        rows = candidates.filter(in_class).orderBy("draw").take(limit)
        cumulative_bytes = accumulate(row.size for row in rows)
        if sampled_hashes := [
            row.draw
            for row, total in zip(rows, cumulative_bytes)
            if total <= sample.max_bytes
        ]:
            is_selected |= in_class & (F.col("draw") <= sampled_hashes[-1])
    return is_eligible & is_selected
