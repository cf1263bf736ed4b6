"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Spark counts byte n-grams over all the training text of each language. A document is assigned the
language whose static model would encode its full text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.arrays import RaggedArray, find, run_starts
from tablecraft.llm.lookups import filter_most_frequent
from tablecraft.llm.words import sliding_uint64_view, slice_by_bytes, to_utf8_bytes

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
START_BYTE = 0xFF

# A node key packs a sentinel bit, the context bytes and the next byte, and must fit in a long.
MAX_ORDER = 6

CODING_BATCH_BYTES = 2**21


class ContextTree:
    """PPM context tree for one language, using escape method C with exclusion.

    A byte not seen in the longest known context costs an escape, weighted by the number of distinct
    bytes seen there. The model then backs off to the next shorter context, excluding those bytes.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_indices = np.argsort(nodes)
        self._order = order
        self._nodes = nodes[sort_indices]
        self._counts = counts[sort_indices]
        context_starts = run_starts(self._nodes >> 8)
        self._contexts = self._nodes[context_starts] >> 8
        self._totals = np.add.reduceat(self._counts, context_starts)
        self._kinds = np.diff(context_starts, append=len(nodes))
        parent_counts = np.zeros(len(nodes), np.int64)
        for length in range(1, order + 1):
            level_mask = self._nodes >> 8 * (length + 1) == 1
            parent_indices, _ = find(
                self._nodes, _node_key(self._nodes[level_mask], length - 1)
            )
            parent_counts[level_mask] = self._counts[parent_indices]
        self._totals_in_parent = np.add.reduceat(parent_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, given the prior ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = n_excluded_symbols = np.zeros(len(ngrams), np.int64)
        for length in range(self._order, -1, -1):
            nodes = _node_key(ngrams[pending], length)
            context_indices, has_context = find(self._contexts, nodes >> 8)
            node_indices, has_node = find(self._nodes, nodes)
            n_symbols = np.where(
                has_context, self._kinds[context_indices] - n_excluded_symbols, 0
            )
            has_symbols = n_symbols > 0
            total_weight = self._totals[context_indices] - excluded_total + n_symbols
            weight = np.where(has_node, self._counts[node_indices], n_symbols)
            bits[pending[has_symbols]] += np.log2(
                total_weight[has_symbols] / weight[has_symbols]
            )
            pending = pending[~has_node]
            excluded_total = (self._totals_in_parent[context_indices] * has_context)[
                ~has_node
            ]
            n_excluded_symbols = (self._kinds[context_indices] * has_context)[~has_node]
        bits[pending] += np.log2(256 - n_excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
    ) -> LanguageModel:
        """Count contexts of up to ``order`` bytes in every ``text`` whose ``lang`` is not null.

        If the trees would exceed ``max_nodes`` in total, the rarest contexts are pruned. Their
        bytes are still counted and encoded in shorter contexts. Rows are not deduplicated.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
        labeled_docs = docs.where(F.col("lang").isNotNull()).select("lang", "text")
        ngram_counts = labeled_docs.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        nodes = filter_most_frequent(
            _build_tree_nodes(ngram_counts, order), "rank", max_nodes, "contexts"
        ).toArrow()
        trees = {}
        for language in sorted(nodes["lang"].unique().to_pylist()):
            language_nodes = nodes.filter(pc.equal(nodes["lang"], language))
            trees[language] = ContextTree(
                language_nodes["node"].to_numpy(), language_nodes["n"].to_numpy(), order
            )
        return cls(trees, order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for span in slice_by_bytes(texts, CODING_BATCH_BYTES):
            ngrams, offsets = _byte_ngrams(texts[span], self.order)
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            indices = indices.astype(np.intp)
            is_text = distinct_ngrams & 0xFF != START_BYTE
            for language_idx, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(distinct_ngrams) * is_text
                bits[span, language_idx] = np.add.reduceat(
                    ngram_bits.take(indices), offsets[:-1]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, its posterior probability, and bits per byte."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.trees:
            valid_indices = np.flatnonzero(has_letter)
            valid_texts = texts.filter(has_letter)
            bits = self.code_lengths(valid_texts)
            min_bits = bits.min(axis=1, keepdims=True)
            languages[valid_indices] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[valid_indices] = 1 / np.exp2(min_bits - bits).sum(axis=1)
            bits_per_byte[valid_indices] = (
                min_bits[:, 0] / pc.binary_length(valid_texts).to_numpy()
            )
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    def language_of(self, text_col: Column | str) -> Column:
        """Apply ``predict`` to a text column using an Arrow UDF."""

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        return predict_language(text_col)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each document.

    Ties are broken alphabetically. Texts that are null or contain no letters get 'und' with score 0
    and null ``bits_per_byte``, as do all texts if the model has no languages. Each input row
    produces one output row, including rows with null or duplicate ids.
    """
    predictions = docs.select("doc_id", model.language_of("text").alias("found"))
    return predictions.select("doc_id", "found.*")


def _node_key(ngram: np.ndarray | Column, context_length: int) -> np.ndarray | Column:
    """Pack an n-gram's last ``context_length + 1`` bytes after a sentinel bit marking length."""
    sentinel = 256 ** (context_length + 1)
    return ngram % sentinel + sentinel


def _byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return n-grams of ``order + 1`` bytes. Those ending in ``START_BYTE`` are padding."""
    data, offsets = to_utf8_bytes(texts, bytes([START_BYTE] * (order + 1)))
    padded = np.concatenate([data, np.full(order, START_BYTE, np.uint8)])
    ngrams = sliding_uint64_view(padded)[: len(data)] >> 8 * (7 - order)
    return RaggedArray(ngrams.view(np.int64), offsets)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [
                pc.value_counts(_byte_ngrams(texts[span], order).values)
                for span in slice_by_bytes(texts, CODING_BATCH_BYTES)
            ]
            counts = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            language_column = pa.repeat(language, len(totals))
            columns = {
                "lang": language_column,
                "gram": totals["values"],
                "n": totals["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _build_tree_nodes(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate n-gram counts into nodes of every order. ``rank`` is the context's total count.

    A context never outranks its own suffixes, so pruning by rank preserves the tree structure.
    """
    total = F.sum("n").alias("n")
    ngram_totals = (
        ngram_counts.where(F.col("gram") % 256 != START_BYTE)
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = F.array(
        *[_node_key(F.col("gram"), length) for length in range(order + 1)]
    )
    nodes = (
        ngram_totals.withColumn("node", F.explode(suffixes))
        .groupBy("lang", "node")
        .agg(total)
    )
    context = F.shiftright("node", 8)
    context_total = F.sum("n").over(Window.partitionBy("lang", context))
    return nodes.withColumn(
        "rank", F.when(context == 1, 2**62).otherwise(context_total)
    )
