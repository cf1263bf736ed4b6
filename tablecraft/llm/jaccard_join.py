"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. One scan fingerprints each shingle set, to collapse exact duplicates into one representative, and
   counts common shingles, so that the global token orderings can rank boilerplate last.
2. Prefixes under the first ordering are shuffled. Documents sharing a prefix token are grouped by
   its anchor, the smallest of their ids. Near-duplicates share many tokens but few anchors.
3. Each anchor's documents are split into blocks, and each pair of blocks forms a tile for one task.
   The task intersects the prefix filters of all orderings and verifies the remaining candidates.
4. Each tile returns a spanning forest and link counts instead of pairs, and the forests are merged
   into connected components.

Results are never capped or sampled. Shingles are compared by 61-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import quote_identifier
from tablecraft.llm.arrays import RaggedArray, mix64
from tablecraft.llm.components import connected_components, local_connected_components
from tablecraft.llm.lookups import (
    skew_safe_left_join,
    materialize_with_broadcast_hint,
    filter_most_frequent,
    deduplicate_by_id,
    with_group_aggregates,
)
from tablecraft.llm.shingles import (
    ORDER_SHIFT,
    PrefixFilter,
    min_prefix_overlap,
    overlap_matrix,
    shingle_sets,
    token_slots,
)
from tablecraft.llm.words import text_batches
from tablecraft.workspace import materialize_as_parquet

# A shingle is common if it occurs in at least this many distinct sets within a batch of this size.
COMMON_HOLDERS, SURVEYED_AT_ONCE = 3, 2**23
MAX_COMMON_SLOTS = 1_000_000

POSTINGS_BATCH_SIZE = 2**20

SHINGLE_STATS_SCHEMA = """
    doc_id long, n_shingles long, fingerprint binary, common array<struct<slot: long, n: long>>
"""


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words. Text is split on ASCII whitespace, with ASCII
    letters lowercased. The other settings only affect performance: the number of global token
    orderings, and the target number of documents and shingles per block.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3
    block_docs: int = 512
    block_shingles: int = 400_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the connected component. ``n_links`` counts directly
        linked documents, including exact duplicates; the ``percent`` threshold is inclusive. A text
        shorter than a shingle has one shingle, and a null or empty text has no shingles or links.
        Long texts are not truncated. Rows are deduplicated by id, keeping the text that sorts last.
        Rows with a null id are dropped.
        """
        return self._groups(
            deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", ["text"])
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each connected component, preserving all columns."""
        docs = deduplicate_by_id(docs, "doc_id", ["text"])
        duplicates = self._groups(docs.select("doc_id", "text")).filter(
            "doc_id != component_id"
        )
        deduplicated = docs.join(
            materialize_with_broadcast_hint(duplicates.select("doc_id"), "duplicates"),
            "doc_id",
            "left_anti",
        )
        return deduplicated.select(*map(quote_identifier, docs.columns))

    def _groups(self, docs: DataFrame) -> DataFrame:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "percent must lie in 1..100, shingle_words and n_orders be positive"
            )
        shingle_stats = materialize_as_parquet(
            docs.mapInArrow(self._survey, SHINGLE_STATS_SCHEMA), "shingle-sets"
        )
        members = materialize_as_parquet(
            _group_exact_duplicates(shingle_stats), "copies"
        )
        prefix_filter = self._prefix_filter(shingle_stats)
        duplicate_ids = members.filter("doc_id != representative").select("doc_id")
        distinct_docs = docs.join(
            materialize_with_broadcast_hint(duplicate_ids, "copy-ids"),
            "doc_id",
            "left_anti",
        )

        doc_anchors = self._meetings(
            self._shared_tokens(distinct_docs, prefix_filter), members
        )
        tiles = _replicate_to_tiles(
            docs.join(
                materialize_with_broadcast_hint(
                    doc_anchors, "meetings", F.size("anchors")
                ),
                "doc_id",
            )
        )
        forests = tiles.groupBy("anchor", "low_block", "high_block").applyInArrow(
            lambda tile: self._link(tile, prefix_filter),
            "node long, root long, n_links long",
        )
        return _build_component_report(
            members, materialize_as_parquet(forests, "forests")
        )

    def _survey(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprint each shingle set. Each batch's first row stores its common slot counts."""
        for batch in text_batches(batches, SURVEYED_AT_ONCE):
            shingles = shingle_sets(batch["text"], self.shingle_words)
            hash_halves = [
                shingles.sums(),
                shingles._replace(values=mix64(shingles.values)).sums(),
            ]
            fingerprints = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(16),
                len(batch),
                [None, pa.py_buffer(np.stack(hash_halves, axis=1))],
            )
            _, distinct_indices = np.unique(hash_halves[1], return_index=True)
            tokens, counts = np.unique(
                shingles.take(distinct_indices).values, return_counts=True
            )
            is_common = counts >= COMMON_HOLDERS
            slot_columns = [token_slots(tokens[is_common]), counts[is_common]]
            common_slots = pa.StructArray.from_arrays(slot_columns, ["slot", "n"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_shingles": shingles.sizes(),
                    "fingerprint": fingerprints.cast(pa.binary()),
                    "common": pa.ListArray.from_arrays(
                        [0] + [len(common_slots)] * len(batch), common_slots
                    ),
                }
            )

    def _prefix_filter(self, shingle_stats: DataFrame) -> PrefixFilter:
        slot_counts = (
            shingle_stats.select(F.inline("common"))
            .groupBy("slot")
            .agg(F.sum("n").alias("n"))
        )
        slots, counts = (
            filter_most_frequent(slot_counts, "n", MAX_COMMON_SLOTS, "common")
            .toArrow()
            .columns
        )
        return PrefixFilter(
            self.percent, self.n_orders, slots.to_numpy(), counts.to_numpy()
        )

    def _shared_tokens(self, docs: DataFrame, prefix_filter: PrefixFilter) -> DataFrame:
        """Return the prefix tokens shared by documents of similar size, with each token's anchor.

        Nearly all tokens are unique, and a single window pass drops them. Common tokens can occur
        in any number of documents, so they are spread across window partitions to avoid skew and
        always pass this filter. The few remaining rows then go through a salted aggregation.
        """

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches, POSTINGS_BATCH_SIZE):
                shingles = shingle_sets(batch["text"], self.shingle_words)
                tokens = prefix_filter.prefixes(shingles, order=0)
                doc_columns = {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "size": shingles.sizes(),
                }
                postings_batch = pa.record_batch(doc_columns).take(tokens.owners())
                yield postings_batch.append_column(
                    "token", pa.array(tokens.values.view(np.int64))
                )

        postings = docs.mapInArrow(emit_postings, "doc_id long, size long, token long")
        is_common = F.shiftrightunsigned("token", ORDER_SHIFT) > 0
        size = F.col("size")
        partition_key = F.when(is_common, F.xxhash64("token", "doc_id")).otherwise(
            F.col("token")
        )
        size_window = Window.partitionBy(partition_key).orderBy(size)
        prev_in_range = 100 * F.lag(size).over(size_window) >= self.percent * size
        next_in_range = 100 * size >= self.percent * F.lead(size).over(size_window)
        flagged_postings = postings.withColumn(
            "shared", is_common | prev_in_range | next_in_range
        )
        shared_postings = materialize_as_parquet(
            flagged_postings.filter("shared").select("token", "doc_id"), "postings"
        )
        anchor = F.min("doc_id").alias("anchor")
        return with_group_aggregates(
            shared_postings, "token", "doc_id", anchor, min_rows=2
        )

    def _meetings(self, shared_tokens: DataFrame, members: DataFrame) -> DataFrame:
        """Return each candidate document's sorted ``anchors`` with their block counts.

        A pair is compared under its first common anchor, so a document keeps an anchor only if
        that anchor and the later ones cover enough of the document's shared tokens.
        """
        anchor_counts = shared_tokens.groupBy("doc_id", "anchor").agg(
            F.count("*").alias("n_shared")
        )
        anchor_stats = anchor_counts.join(
            members.select("doc_id", "n_shingles", "n_copies"), "doc_id"
        )
        n_shared = F.sum("n_shared").over(
            Window.partitionBy("doc_id").orderBy(F.desc("anchor"))
        )
        candidates = anchor_stats.withColumn(
            "viable", n_shared >= min_prefix_overlap("n_shingles", self.percent)
        )
        candidates = materialize_as_parquet(candidates.filter("viable"), "anchors")
        blocks_needed = F.greatest(
            F.count("*") / self.block_docs, F.sum("n_shingles") / self.block_shingles
        )
        n_blocks = F.ceil(blocks_needed).cast("int").alias("n_blocks")
        with_block_counts = with_group_aggregates(
            candidates, "anchor", "doc_id", n_blocks, min_rows=2
        )
        anchors = F.sort_array(F.collect_list(F.struct("anchor", "n_blocks")))
        return with_block_counts.groupBy("doc_id", "n_copies").agg(
            anchors.alias("anchors")
        )

    def _link(self, tile: pa.Table, prefix_filter: PrefixFilter) -> pa.Table:
        """Find a tile's links. Each pair is compared only once, under its first common anchor."""
        tile = tile.sort_by("doc_id")
        doc_ids, n_copies, blocks = map(
            np.asarray, (tile["doc_id"], tile["n_copies"], tile["block"])
        )
        shingles = shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
        anchor_lists = tile["earlier"].combine_chunks()
        earlier_anchors = RaggedArray.of_sizes(
            anchor_lists.flatten().to_numpy(), anchor_lists.value_lengths().to_numpy()
        )
        candidate_mask = prefix_filter.candidates(shingles) & ~overlap_matrix(
            [earlier_anchors]
        )
        if tile["low_block"][0] != tile["high_block"][0]:
            candidate_mask &= blocks[:, None] != blocks
        left, right = np.nonzero(np.triu(candidate_mask, 1))
        is_similar = prefix_filter.verify(shingles, left, right)
        left, right = left[is_similar], right[is_similar]

        n_links = np.zeros(len(tile), np.int64)
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        roots = doc_ids[local_connected_components(len(tile), left, right)]
        return pa.table({"node": doc_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )


def _group_exact_duplicates(shingle_stats: DataFrame) -> DataFrame:
    """Group documents by shingle set, adding the group's smallest id and size to each row."""
    fallback_key = F.col("doc_id").cast("string").cast("binary")
    group_key = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        fallback_key
    )
    keyed_docs = shingle_stats.select("doc_id", "n_shingles", group_key.alias("set"))
    aggregates = F.min("doc_id").alias("representative"), F.count("*").alias("n_copies")
    return with_group_aggregates(keyed_docs, "set", "doc_id", *aggregates).drop("set")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each document to every tile that includes its block, for each of its anchors."""
    exploded = candidates.select("*", F.posexplode("anchors").alias("place", "meeting"))
    block = F.pmod(F.hash("doc_id"), F.col("meeting.n_blocks"))
    other_block = F.explode(F.sequence(F.lit(0), F.col("meeting.n_blocks") - 1))
    return exploded.withColumn("other", other_block).select(
        "meeting.anchor",
        F.least(block, "other").alias("low_block"),
        F.greatest(block, "other").alias("high_block"),
        block.alias("block"),
        F.slice("anchors.anchor", 1, F.col("place")).alias("earlier"),
        F.col("doc_id").cast("long"),
        "n_copies",
        "text",
    )


def _build_component_report(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Merge the forests and propagate component ids and link counts to exact duplicates."""
    roots = connected_components(forests.filter("root < node").select("node", "root"))
    link_counts = forests.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = link_counts.join(roots, "node", "left").withColumnRenamed(
        "node", "representative"
    )
    return skew_safe_left_join(
        members,
        materialize_as_parquet(components, "groups"),
        "representative",
        "doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "representative").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
    )
