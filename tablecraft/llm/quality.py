"""Rule-based quality filtering with a bounded false rejection rate, in pure Spark SQL.

Two base rules always apply. The others tighten together over a grid of strictness levels that is
fixed before any label is seen, so every labelled document is a holdout. This is "Learn then Test"
(Angelopoulos et al., 2021): a stratum may use a level only if the exact binomial bound on its false
rejection rate is within the limit. Levels use fixed-sequence testing, which needs no correction,
and alpha is split across strata (Bonferroni), so all bounds hold simultaneously.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import prevent_inlining, quote_identifier
from tablecraft.llm.binomial import clopper_pearson_upper_bound
from tablecraft.llm.lookups import join_binary_labels, skew_safe_left_join
from tablecraft.llm.quality_signals import text_counts
from tablecraft.workspace import materialize_as_parquet

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

# Level 0 rejects nothing; levels 1 to NUM_LEVELS go from each rule's lenient to its strict cutoff.
NUM_LEVELS = 20


@dataclass(frozen=True)
class Rule:
    """Reject a document if the ratio of two of its ``text_counts`` is above the cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def ratio(self, counts: Column) -> Column:
        """Return the rule's ratio for a document, or 0 if the document is empty."""
        return counts[self.count] / F.greatest(counts[self.per], F.lit(1))

    def cutoffs(self) -> Column:
        """Return the geometrically decreasing cutoffs for levels 1 and up."""
        step = (self.strict / self.lenient) ** (1 / (NUM_LEVELS - 1))
        return F.lit(
            [round(self.lenient * step**level, 4) for level in range(NUM_LEVELS)]
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.05),
    Rule("capitals", "n_upper", "word_chars", lenient=0.9, strict=0.3),
    Rule("non_letters", "n_non_letters", "word_chars", lenient=0.9, strict=0.4),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.35),
)


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum exceeds the ``max_false_rejection`` rate.

    The rate is measured over good documents that pass the base rules, and assumes the labelled
    ones are a random sample of them. Strata with fewer than ``min_good`` such labelled documents
    are too small for a useful bound, so they share one pooled stratum with null and unseen values.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good: int = 150


@dataclass(frozen=True)
class QualityFilter:
    """Quality rules with a calibrated strictness level per stratum.

    ``levels`` holds the ``stratum`` (null if pooled), its ``level`` and ``cutoffs``, and the
    statistics ``n_good``, ``good_rejected``, ``bad_rejected`` and ``false_rejection_bound``.
    """

    levels: DataFrame
    stratum: str
    rules: Sequence[Rule]

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        limit: RiskLimit = RiskLimit(),
        rules: Sequence[Rule] = RULES,
    ) -> QualityFilter:
        """Calibrate levels on all documents whose ``quality`` in ``labels`` is 1 (good) or 0.

        Each stratum takes the level with the fewest misclassifications within the risk limit, or
        the median level on a tie. With too few labels this is level 0, so only base rules apply.
        """
        stratified = docs.select(
            "doc_id", "text", F.col(stratum).cast("string").alias("stratum")
        )
        examples = join_binary_labels(stratified, labels, "quality")
        with_counts = examples.withColumn(
            "counts", prevent_inlining(text_counts("text"))
        )
        counts, is_good = F.col("counts"), F.col("label")
        label_counts = (
            with_counts.filter(~fails_base_rules(counts))
            .groupBy("stratum", _first_rejecting_level(counts, rules).alias("first"))
            .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
        )
        selected = _choose_levels(
            materialize_as_parquet(
                _count_rejections(label_counts, limit.min_good), "rejections"
            ),
            limit,
        )
        cutoffs = [
            F.get(rule.cutoffs(), F.col("level") - 1).alias(rule.name) for rule in rules
        ]
        levels = materialize_as_parquet(
            selected.withColumn("cutoffs", F.struct(*cutoffs)), "levels"
        )
        return cls(levels, stratum, rules)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``text_counts``, ``base_failed``, ``broken_rules`` and ``kept``.

        A ratio equal to its cutoff passes. Null or empty text fails the base rules, and long text
        is not truncated. Each input row produces one output row, even with a null or duplicate id.
        """
        results = self._verdicts(docs, ["doc_id"])
        return results.select(
            "row.doc_id", "counts.*", "base_failed", "broken_rules", "kept"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with all their original columns."""
        return self._verdicts(docs, docs.columns).filter("kept").select("row.*")

    def _verdicts(self, docs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        rows = docs.select(
            "doc_id",
            F.struct(*map(quote_identifier, passthrough_cols)).alias("row"),
            F.col(self.stratum).cast("string").alias("stratum"),
            prevent_inlining(text_counts("text")).alias("counts"),
        )
        pooled = self.levels.filter(F.col("stratum").isNull()).first()
        level = F.coalesce("level", F.lit(pooled.level if pooled else 0))
        counts = F.col("counts")
        violations = [
            F.when(rule.ratio(counts) > F.get(rule.cutoffs(), level - 1), rule.name)
            for rule in self.rules
        ]
        stratum_levels = self.levels.select("stratum", "level")
        results = skew_safe_left_join(
            rows, stratum_levels, "stratum", "doc_id"
        ).withColumns(
            {
                "base_failed": fails_base_rules(counts),
                "broken_rules": F.concat_ws(",", *violations),
            }
        )
        return results.withColumn(
            "kept", ~F.col("base_failed") & (F.col("broken_rules") == "")
        )


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive."""
    too_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | too_repetitive


def _first_rejecting_level(counts: Column, rules: Sequence[Rule]) -> Column:
    def count_levels_passed(rule: Rule) -> Column:
        return F.size(
            F.filter(rule.cutoffs(), lambda cutoff: rule.ratio(counts) <= cutoff)
        )

    return F.array_min(F.array(F.lit(NUM_LEVELS), *map(count_levels_passed, rules))) + 1


def _count_rejections(label_counts: DataFrame, min_good: int) -> DataFrame:
    """Pool the small strata and count the good and bad documents rejected at each level."""
    has_enough_labels = F.sum("good").over(Window.partitionBy("stratum")) >= min_good
    pooled = label_counts.withColumn(
        "stratum", F.when(has_enough_labels, F.col("stratum"))
    )
    levels = pooled.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(NUM_LEVELS)))
    )
    rejected = (F.col("first") <= F.col("level")).cast("long")
    return levels.groupBy("stratum", "level").agg(
        F.sum("good").alias("n_good"),
        F.sum(F.col("good") * rejected).alias("good_rejected"),
        F.sum(F.col("bad") * rejected).alias("bad_rejected"),
    )


def _choose_levels(rejections: DataFrame, limit: RiskLimit) -> DataFrame:
    """Select each stratum's level with the fewest misclassifications within the risk limit.

    Rejections are monotonic in the level, so filtering on the bound equals fixed-sequence testing.
    """
    n_strata = max(rejections.filter("level = 0").count(), 1)
    alpha = F.lit((1 - limit.confidence) / n_strata)
    upper_bound = clopper_pearson_upper_bound(
        F.col("good_rejected"), F.col("n_good"), alpha
    )
    is_candidate = F.col("good_rejected") <= limit.max_false_rejection * F.col("n_good")
    with_bounds = rejections.filter(is_candidate).withColumn(
        "false_rejection_bound",
        prevent_inlining(F.when(F.col("level") > 0, upper_bound).otherwise(0.0)),
    )
    valid = with_bounds.filter(
        F.col("false_rejection_bound") <= limit.max_false_rejection
    )
    by_stratum = Window.partitionBy("stratum")
    by_errors = by_stratum.orderBy(F.col("good_rejected") - F.col("bad_rejected"))
    best = valid.withColumn("rank", F.rank().over(by_errors)).filter("rank = 1")
    row_number = F.row_number().over(by_stratum.orderBy("level"))
    is_median = row_number == F.ceil(F.count("*").over(by_stratum) / 2)
    return best.withColumn("middle", is_median).filter("middle").drop("rank", "middle")
