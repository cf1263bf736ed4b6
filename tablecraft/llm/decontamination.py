"""Benchmark decontamination: detect training documents that contain benchmark items.

Spark builds a BM25-weighted inverted index of the items. Every passage of every document queries
the index, and each item that scores above the threshold is verified against the passage, with
question and answer overlap measured separately. The corpus is only scanned, never shuffled. A large
benchmark is split into bounded shards, with one scan per shard; sharding does not affect weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from tablecraft.literals import as_struct
from tablecraft.llm.arrays import RaggedArray, find
from tablecraft.llm.lookups import with_group_aggregates
from tablecraft.llm.retrieval import InvertedIndex
from tablecraft.llm.words import (
    ngrams,
    split_alphanumeric,
    sliding_window_hashes,
    slice_by_bytes,
)
from tablecraft.workspace import materialize_as_parquet

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Terms are word bigrams, which rarely match by chance, so most queries exit early.
TERM_NGRAM_SIZE = 2

MIN_STRIDE = 64

CONTAMINATION_SCHEMA = """
    item_id long, score double, question_overlap double, answer_overlap double, passage_start long
"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a passage contains a benchmark item.

    An item is a candidate if the passage reaches ``min_score`` as a fraction of the item's BM25
    score against itself. The overlap of a question or answer is the fraction of its words covered
    by ``run_words``-word n-grams found in the passage. Both parts must reach ``min_overlap``, or
    either one must reach ``min_lone_overlap``. Matches of fewer than ``min_words`` words are
    indistinguishable from chance, so shorter items are never reported.
    """

    min_score: float = 0.2
    run_words: int = 4
    min_overlap: float = 0.5
    min_lone_overlap: float = 0.9
    min_words: int = 8

    def matched_words(self, part: np.ndarray, passage: np.ndarray) -> int:
        """Count the words of a question or answer covered by n-grams found in the passage."""
        ngram_size = min(self.run_words, len(part))
        if not 0 < ngram_size <= len(passage):
            return 0
        _, is_match = find(
            np.sort(sliding_window_hashes(passage, ngram_size)),
            sliding_window_hashes(part, ngram_size),
        )
        return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size)))

    def confirms(self, match_counts: list[int], word_counts: list[int]) -> bool:
        """Return whether the question and answer match counts meet the overlap thresholds."""
        part_counts = list(zip(match_counts, word_counts))
        both_overlap = all(
            matched >= self.min_overlap * total for matched, total in part_counts
        )
        return (both_overlap and sum(match_counts) >= self.min_words) or any(
            matched >= max(self.min_lone_overlap * total, self.min_words)
            for matched, total in part_counts
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Tokenized benchmark items, their BM25-weighted postings, and the passage stride.

    A passage spans two strides and a stride is at least as long as the longest item, so an item
    at any position in a document is fully contained in some passage.
    """

    items: DataFrame
    postings: DataFrame
    n_shards: int
    stride: int

    @classmethod
    def build(
        cls, items: DataFrame, words_per_shard: int = 1_000_000
    ) -> BenchmarkIndex:
        """Build an index from rows of ``item_id``, ``question`` and ``answer``.

        Null questions and answers are treated as empty, and rows are deduplicated. Items are
        hash-partitioned into shards of about ``words_per_shard`` words. A task loads one shard
        at a time.
        """
        distinct_items = items.select(
            F.col("item_id").cast("long"), "question", "answer"
        ).distinct()
        entry_key = F.xxhash64(
            F.to_json(F.struct("item_id", "question", "answer"))
        ).alias("entry")
        tokenized = distinct_items.select(
            entry_key, "item_id", _item_words().alias("parts")
        )
        hashed_items = materialize_as_parquet(
            tokenized.select("entry", "item_id", "parts.*"), "benchmark-items"
        )
        hashed_items = hashed_items.where(F.size("terms") > 0)
        term_count = F.size("terms")
        n_items, total_terms, max_terms = hashed_items.agg(
            F.count("*"), F.sum(term_count), F.max(term_count)
        ).first()
        postings = materialize_as_parquet(
            _bm25_postings(hashed_items, n_items, total_terms or 1),
            "benchmark-postings",
        )
        n_shards = math.ceil((total_terms or 1) / words_per_shard)
        return cls(
            hashed_items,
            postings,
            n_shards,
            max(MIN_STRIDE, (max_terms or 0) + TERM_NGRAM_SIZE),
        )

    def leaks_in(self, text_col: str, shard: int, rule: ContaminationRule) -> Column:
        """Return each text's matches in a shard as an array of ``CONTAMINATION_SCHEMA`` structs."""
        return_type = ArrayType(as_struct(CONTAMINATION_SCHEMA))
        in_shard = F.pmod("entry", F.lit(self.n_shards)) == shard
        items = self.items.where(in_shard).drop("terms").toArrow().sort_by("entry")
        if not len(items):
            return F.array().cast(return_type)
        postings = self.postings.where(in_shard).toArrow()
        stride = self.stride
        arrow_type = to_arrow_type(return_type)

        @F.arrow_udf(return_type)
        def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searcher = _ShardSearcher(items, postings, stride, rule)
            for texts in batches:
                matches = [
                    row
                    for span in slice_by_bytes(texts)
                    for row in searcher.leaks(texts[span])
                ]
                yield pa.array(matches, arrow_type)

        return find_matches(text_col)


class _ShardSearcher:
    """Searches one index shard in memory within a Spark task."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, stride: int, rule: ContaminationRule
    ) -> None:
        self._items = items
        self._stride = stride
        self._rule = rule
        item_indices = np.searchsorted(
            items["entry"].to_numpy(), postings["entry"].to_numpy()
        )
        terms = postings["term"].to_numpy().view(np.uint64)
        self._index = InvertedIndex(terms, item_indices, postings["weight"].to_numpy())

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified items for each text, each with its earliest top-scoring passage."""
        words = split_alphanumeric(texts)
        terms = ngrams(words, TERM_NGRAM_SIZE)
        positions, term_ids = self._index.known(terms.values)
        doc_indices = np.searchsorted(terms.bounds, positions, "right") - 1
        stride_indices = (positions - terms.bounds[doc_indices]) // self._stride
        passage_indices = np.concatenate(
            [stride_indices, np.maximum(stride_indices - 1, 0)]
        )
        query_ids = passage_indices * len(texts) + np.tile(doc_indices, 2)
        hits = self._index.search(query_ids, np.tile(term_ids, 2), self._rule.min_score)

        doc_words = RaggedArray(words.hashes, words.bounds)
        matches_by_doc: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for query_id, item_idx, score in sorted(
            hits, key=lambda hit: (-hit[2], hit[0])
        ):
            passage_idx, doc_idx = divmod(query_id, len(texts))
            start = passage_idx * self._stride
            passage = doc_words.row(doc_idx)[start : start + 2 * self._stride]
            if item_idx not in matches_by_doc[doc_idx] and (
                overlaps := self._verify(item_idx, passage)
            ):
                item_id = self._items["item_id"][item_idx].as_py()
                matches_by_doc[doc_idx][item_idx] = (
                    item_id,
                    min(score, 1.0),
                    *overlaps,
                    start,
                )
        return [list(matches.values()) for matches in matches_by_doc]

    def _verify(self, item_idx: int, passage: np.ndarray) -> list[float | None] | None:
        words = self._items["words"][item_idx].values.to_numpy().view(np.uint64)
        parts = np.split(words, [self._items["question_words"][item_idx].as_py()])
        match_counts = [self._rule.matched_words(part, passage) for part in parts]
        if not self._rule.confirms(match_counts, [len(part) for part in parts]):
            return None
        return [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    For "Question? Answer" items, the answer is everything after the last question mark. Without a
    question mark, as in text completion items, it is the last third of the words.
    """
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    prompt_length = F.size(words) - F.floor(F.size(words) / 3)
    has_question = F.col("text").contains("?")
    answer = F.substring_index("text", "?", -1)
    question = F.left("text", F.length("text") - F.length(answer))
    prompt = F.array_join(F.slice(words, 1, prompt_length), " ")
    completion = F.array_join(F.slice(words, prompt_length + 1, F.size(words)), " ")
    return benchmark.select(
        "item_id",
        F.when(has_question, question).otherwise(prompt).alias("question"),
        F.when(has_question, answer).otherwise(completion).alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id`` and the ``CONTAMINATION_SCHEMA`` fields for each document-item match.

    Matching ignores case, punctuation and whitespace. ``passage_start`` is the word offset of the
    top-scoring passage, with ties going to the earliest. The overlap of an empty question or answer
    is null. Long texts are not truncated; null or empty texts and an empty benchmark produce no
    matches. Rows are searched independently, including those with null or duplicate ids.
    """

    def search_shard(shard: int) -> DataFrame:
        matches = docs.select("doc_id", F.inline(index.leaks_in("text", shard, rule)))
        return materialize_as_parquet(matches, "leaks")

    return reduce(DataFrame.union, map(search_shard, range(index.n_shards)))


def drop_contaminated(
    docs: DataFrame,
    index: BenchmarkIndex,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    for shard in range(index.n_shards):
        remaining_docs = (
            materialize_as_parquet(docs, "decontaminated") if shard else docs
        )
        docs = remaining_docs.where(F.size(index.leaks_in("text", shard, rule)) == 0)
    return docs


def _item_words() -> Column:
    @F.arrow_udf("words array<long>, terms array<long>, question_words long")
    def tokenize_items(questions: pa.Array, answers: pa.Array) -> pa.Array:
        texts = pc.binary_join_element_wise(
            questions, answers, " ", null_handling="replace"
        )
        words = split_alphanumeric(texts)
        list_arrays = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
            for hashes, offsets in (
                (words.hashes, words.bounds),
                ngrams(words, TERM_NGRAM_SIZE),
            )
        ]
        columns = [*list_arrays, np.diff(split_alphanumeric(questions).bounds)]
        return pa.StructArray.from_arrays(columns, ["words", "terms", "question_words"])

    return tokenize_items("question", "answer")


def _bm25_postings(items: DataFrame, n_items: int, total_terms: int) -> DataFrame:
    """Compute the BM25 weight of each term in each item, normalized to sum to 1 per item."""
    terms = items.select(
        "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_counts = terms.groupBy("entry", "length", "term").agg(
        F.count("*").alias("repeats")
    )
    term_counts = with_group_aggregates(
        term_counts, "term", "entry", F.count("*").alias("holders")
    )
    doc_freq = F.col("holders")
    term_freq = F.col("repeats")
    idf = F.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * (n_items / total_terms))
    weight = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
    normalized_weight = weight / F.sum(weight).over(Window.partitionBy("entry"))
    return term_counts.select("entry", "term", normalized_weight.alias("weight"))
