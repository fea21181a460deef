"""Exact substring deduplication across documents, using run-length indexes.

A corpus is too large to index in one task, and querying every index shard with every document is
quadratic. The index is therefore sharded by content, using the anchors from ``fragments``:

1. Documents are hash-partitioned into blocks. Steps 2, 3 and 5 reuse this shuffle of the texts.
2. Each block reports its distinct anchors and receives those that occur in multiple documents.
3. It sends their fragments to the anchors' shards, at most twice each however many copies it has.
   Hot anchors, too frequent for one task, are split into windows that are routed by window hash.
4. Each shard builds run-length indexes over the fragments of earlier documents, queries them with
   the fragments of later documents, and returns the spans of long matches.
5. Each block removes those spans.

Hashes are only used for routing and matching compares bytes, so the result is exact.
Messages between a block and a shard are batched into a single row of arrays.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    split_ranges_by_size,
)
from returnrisk.llm.fragments import DocumentBlock, stand_ins
from returnrisk.llm.run_length_index import RunLengthIndex

INDEX_BYTES = 1 << 19

_ENVELOPE_SCHEMA = "recipient bigint, sender bigint"
_ANCHOR_COUNTS_SCHEMA = (
    f"{_ENVELOPE_SCHEMA}, tags array<int>, counts array<int>, shared array<boolean>"
)
_SHARED_ANCHORS_SCHEMA = f"{_ENVELOPE_SCHEMA}, tags array<int>, crowded array<boolean>"
_FRAGMENTS_SCHEMA = f"{_ENVELOPE_SCHEMA}, tags array<int>, doc_ids array<bigint>, starts array<int>, texts array<binary>"
_MATCHES_SCHEMA = f"{_ENVELOPE_SCHEMA}, starts array<int>, sizes array<int>"
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary"


def _pack_messages(recipients: np.ndarray, sender: pa.Scalar, **columns) -> pa.Table:
    """Group entries into one row per recipient, collecting each column into an array."""
    order = np.argsort(recipients, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(recipients[order]))
    bounds = np.append(group_starts, len(order))
    arrays = {
        name: to_list_array(pa.array(values).take(order), bounds)
        for name, values in columns.items()
    }
    envelope = {
        "recipient": recipients[order[group_starts]],
        "sender": pa.repeat(sender, len(group_starts)),
    }
    return pa.table(envelope | arrays)


def _unpack_messages(messages: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten messages into per-entry arrays: the sender, followed by each of ``columns``."""
    counts = pc.list_value_length(messages[columns[0]]).to_numpy()
    entries = [pc.list_flatten(messages[name]).to_numpy() for name in columns]
    return [np.repeat(messages["sender"].to_numpy(), counts), *entries]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _bisect_anchor_groups(
    tags: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each fragment with all earlier documents sharing its anchor, using few collections.

    Each anchor's documents are bisected recursively; at each level the earlier half is indexed and
    the later half queries it. Fragments must be sorted by tag and document. Returns, per entry,
    the fragment index, whether it starts a collection, and whether it is a query.
    """
    is_anchor_start = run_start_mask(tags)
    group_starts = np.flatnonzero(is_anchor_start)
    sizes = np.diff(group_starts, append=len(tags))
    ranks = np.cumsum(is_anchor_start | run_start_mask(doc_ids))
    ranks -= np.repeat(ranks[group_starts], sizes)
    last_ranks = np.repeat(ranks[group_starts + sizes - 1], sizes)
    levels = []
    for level in range(int(ranks.max()).bit_length() or 1):
        rows = np.flatnonzero((ranks >> level | 1) << level <= last_ranks)
        halves = ranks[rows] >> level
        levels.append(
            (rows, is_anchor_start[rows] | run_start_mask(halves >> 1), halves % 2 == 1)
        )
    return tuple(map(np.concatenate, zip(*levels)))


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted spans that overlap or touch, unless the later starts at one of ``boundaries``."""
    is_span_start = np.isin(starts, boundaries) | (starts > np.append(-1, ends)[:-1])
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard Arrow functions for each deduplication step."""

    length: int
    shards: int
    crowd: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to addresses: shard id in the high 32 bits, shard-local tag in the low bits."""
        shards = (hashes >> np.uint64(32)).astype(np.int64) % self.shards
        return shards << 32 | hashes.view(np.int64) & (1 << 31) - 1

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        block = DocumentBlock(documents, self.length)
        addresses = self._addresses(block.anchors)
        order = np.argsort(addresses)
        group_starts = np.flatnonzero(run_start_mask(addresses[order]))
        unique_addresses = addresses[order[group_starts]]
        doc_ids = block.doc_ids[order]
        return _pack_messages(
            unique_addresses >> 32,
            documents["block"][0],
            tags=unique_addresses.astype(np.int32),
            counts=np.diff(group_starts, append=len(order)).astype(np.int32),
            shared=np.minimum.reduceat(doc_ids, group_starts)
            < np.maximum.reduceat(doc_ids, group_starts),
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        blocks, tags, counts, is_shared = _unpack_messages(
            messages, "tags", "counts", "shared"
        )
        _, anchor_idx, sender_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        is_hot = (np.bincount(anchor_idx, counts) > self.crowd)[anchor_idx]
        is_shared = is_shared | (sender_counts[anchor_idx] > 1)
        shard = messages["recipient"][0]
        return _pack_messages(
            blocks[is_shared], shard, tags=tags[is_shared], crowded=is_hot[is_shared]
        )

    def send_fragments(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        block = DocumentBlock(documents, self.length)
        shards, tags, is_hot = _unpack_messages(messages, "tags", "crowded")
        addresses = self._addresses(block.anchors)
        shared_addresses = shards << 32 | tags
        fragment_idx = np.unique(
            block.stand_ins(np.flatnonzero(_is_in(addresses, shared_addresses)))
        )
        is_split = _is_in(addresses[fragment_idx], shared_addresses[is_hot])

        part_counts = np.where(is_split, block.windows[fragment_idx], 1)
        fragment_idx = np.repeat(fragment_idx, part_counts)
        is_split = np.repeat(is_split, part_counts)
        part_idx = np.arange(len(fragment_idx)) - np.repeat(
            sizes_to_offsets(part_counts)[:-1], part_counts
        )
        starts = block.starts[fragment_idx] + part_idx
        addresses = addresses[fragment_idx]
        addresses[is_split] = self._addresses(
            block.hashes(starts[is_split], self.length)
        )
        return _pack_messages(
            addresses >> 32,
            documents["block"][0],
            tags=addresses.astype(np.int32),
            doc_ids=block.doc_ids[fragment_idx],
            starts=starts.astype(np.int32),
            texts=block.cut(
                starts, np.where(is_split, 1, block.windows[fragment_idx])
            ).cast(pa.binary()),
        )

    def _long_matches(
        self, texts: pa.Array, tags: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each fragment's long matches, which overlap at its anchor."""
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        match_starts = sizes.copy()
        match_ends = np.zeros_like(sizes)
        rows, is_collection_start, is_query = _bisect_anchor_groups(tags, doc_ids)
        bounds = np.append(np.flatnonzero(is_collection_start), len(rows))
        for first, last in split_ranges_by_size(
            np.diff(sizes_to_offsets(sizes[rows])[bounds]), INDEX_BYTES
        ):
            batch = slice(bounds[first], bounds[last])
            collections = np.cumsum(is_collection_start[batch]) - 1
            query_mask = is_query[batch]
            indexed = rows[batch][~query_mask]
            queries = rows[batch][query_mask]
            index = RunLengthIndex(texts.take(indexed), collections[~query_mask])
            lengths, _ = index.matching_statistics(
                texts.take(queries), collections[query_mask]
            )
            hits = np.flatnonzero(lengths >= self.length)
            offsets = sizes_to_offsets(sizes[queries])
            query_idx = np.repeat(np.arange(len(queries)), sizes[queries])[hits]
            np.minimum.at(match_starts, queries[query_idx], hits - offsets[query_idx])
            np.maximum.at(
                match_ends,
                queries[query_idx],
                hits - offsets[query_idx] + lengths[hits],
            )
        return match_starts, match_ends

    def match_fragments(self, messages: pa.Table) -> pa.Table:
        entries = _unpack_messages(messages, "tags", "doc_ids", "starts")
        order = np.lexsort((entries[2], entries[1]))
        blocks, tags, doc_ids, starts = (column[order] for column in entries)
        texts = pc.list_flatten(messages["texts"]).combine_chunks().take(order)
        unique_idx, inverse = np.unique(stand_ins(texts, doc_ids), return_inverse=True)
        match_starts, match_ends = self._long_matches(
            texts.take(unique_idx), tags[unique_idx], doc_ids[unique_idx]
        )
        starts = starts + match_starts[inverse]
        sizes = (match_ends - match_starts)[inverse]
        return _pack_messages(
            blocks[sizes > 0],
            messages["recipient"][0],
            starts=starts[sizes > 0].astype(np.int32),
            sizes=sizes[sizes > 0].astype(np.int32),
        )

    @staticmethod
    def _removed(block: DocumentBlock, messages: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the maximal spans to remove, giving each fragment its representative's matches."""
        _, starts, sizes = _unpack_messages(messages, "starts", "sizes")
        matched_idx = np.searchsorted(block.starts, starts, side="right") - 1
        match_starts = block.windows.copy()
        match_ends = np.zeros_like(block.windows)
        np.minimum.at(match_starts, matched_idx, starts - block.starts[matched_idx])
        np.maximum.at(
            match_ends, matched_idx, starts - block.starts[matched_idx] + sizes
        )
        candidate_idx = np.flatnonzero(
            _is_in(block.anchors, block.anchors[matched_idx])
        )
        rep_idx = block.stand_ins(candidate_idx)
        offsets = block.starts[candidate_idx][match_ends[rep_idx] > 0]
        rep_idx = rep_idx[match_ends[rep_idx] > 0]
        return _merge_spans(
            offsets + match_starts[rep_idx],
            offsets + match_ends[rep_idx],
            block.offsets,
        )

    def cut_matches(self, documents: pa.Table, messages: pa.Table) -> pa.Table:
        block = DocumentBlock(documents, self.length)
        starts, ends = self._removed(block, messages)
        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        kept_offsets = (
            block.offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        return pa.table(
            {
                "doc_id": block.documents["doc_id"],
                "n_bytes": np.diff(block.offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
            }
        )


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8
    byte offsets, end exclusive) and the ``kept`` bytes, which may start or end mid-character.
    Substrings are matched against the original input and never cross document boundaries.
    Duplicates within a document, or between rows with the same id, are retained. A document with a
    null id is left unchanged and causes no removals elsewhere.

    A task processes about ``block_bytes`` of text at a time, plus the longest document, and needs
    roughly 40 times that in memory. ``block_bytes`` does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    total_bytes = texts.agg(F.sum(F.length("text") + min_bytes)).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / block_bytes), 2 * parallelism)
    steps = _DedupSteps(min_bytes, shards=num_blocks, crowd=block_bytes // min_bytes)
    bucketed_texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )

    def apply_grouped(
        df: DataFrame, group_col: str, step: Callable, schema: str
    ) -> DataFrame:
        def run(group: pa.Table) -> pa.Table:
            return step(group)

        return df.groupBy(group_col).applyInArrow(run, schema)

    def apply_cogrouped(messages: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = bucketed_texts.groupBy("block").cogroup(
            messages.groupBy("recipient")
        )
        return cogrouped.applyInArrow(
            lambda block, block_messages: step(block, block_messages), schema
        )

    anchor_counts = apply_grouped(
        bucketed_texts, "block", steps.count_anchors, _ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = apply_grouped(
        anchor_counts, "recipient", steps.find_shared_anchors, _SHARED_ANCHORS_SCHEMA
    )
    fragments = apply_cogrouped(shared_anchors, steps.send_fragments, _FRAGMENTS_SCHEMA)
    matches = apply_grouped(
        fragments, "recipient", steps.match_fragments, _MATCHES_SCHEMA
    )
    return apply_cogrouped(matches, steps.cut_matches, _RESULT_SCHEMA)
