"""Detect documents that contain a benchmark item, even if it is reordered or lightly edited.

A *seed* is the hash of a token n-gram, where n is the minimum tile length. Documents and items
are joined on their seeds. Tiles consist of shared seeds, so a pair's seeds give an upper bound on
its coverage, and only pairs that could reach the threshold are tiled. This pruning introduces no
false negatives.

Two optimizations keep the join small. A bounded-size Bloom filter drops most document seeds
during the scan. Text shared by many items, such as a question template, is assumed to match and
excluded from the join, provided it cannot reach the threshold on its own.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.arrays import (
    Kernel,
    to_list_array,
    map_column,
    sizes_to_offsets,
    valid_window_mask,
)
from returnrisk.llm.corpus import (
    broadcast_if_small,
    count_covered_positions,
    document_key,
    anti_join_documents,
)
from returnrisk.llm.tiling import find_greedy_tiles, rolling_hashes
from returnrisk.operators.joins import skew_safe_join
from returnrisk.scratch import materialize, materialize_steps

MAX_FILTER_WORDS = 1 << 21
# Seeds that occur in more than this many items are treated as template text.
TEMPLATE_ITEMS = 8

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_TILE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)


def tokenize(texts: pa.Array) -> list[np.ndarray]:
    """Split each text into lowercase alphanumeric tokens and return their 64-bit hashes."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    cleaned = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return [
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.translate(_TO_SPACES).split()), np.uint64
        )
        for text in cleaned.cast(pa.large_binary()).to_pylist()
    ]


def _make_seed_kernel(min_match: int, seed_filter: Broadcast | None) -> Kernel:
    """Build a kernel that returns filtered seeds, or all seeds and tokens if there is no filter."""

    def kernel(texts: pa.Array) -> list:
        tokenized = tokenize(texts)
        tokens = np.concatenate(tokenized)
        offsets = sizes_to_offsets(list(map(len, tokenized)))
        seeds = rolling_hashes(tokens, min_match).view(np.int64)
        keep_mask = valid_window_mask(np.diff(offsets), min_match)[: len(seeds)]
        if seed_filter is not None:
            bitset = seed_filter.value
            keep_mask &= bitset[seeds >> 6 & len(bitset) - 1] >> (seeds & 63) & 1 == 1
        starts = np.flatnonzero(keep_mask)
        seed_lists = to_list_array(seeds[starts], np.searchsorted(starts, offsets))
        return (
            [seed_lists, to_list_array(tokens.view(np.int64), offsets)]
            if seed_filter is None
            else [seed_lists]
        )

    return kernel


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def _build_seed_filter(item_seeds: DataFrame) -> Broadcast:
    num_words = min(MAX_FILTER_WORDS, 16 << item_seeds.count().bit_length())
    word_index = F.expr(f"seed >> 6 & {num_words - 1}")
    bit_mask = F.expr("1L << int(seed & 63)")
    indices, words = (
        item_seeds.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow().columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[indices.to_numpy()] = words.to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitset)


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the tokenized benchmark items and the seeds to join on.

    The items' ``given`` column holds the start positions of template seeds assumed to match.
    """
    distinct_items = benchmark.select("item_id", "text").distinct()
    items = materialize(
        map_column(
            distinct_items,
            ["item_id", F.xxhash64("item_id", "text").alias("item")],
            _valid_utf8_text(),
            partial(_make_seed_kernel, min_match, None),
            "seeds array<bigint>, tokens array<bigint>",
        )
    )
    seeds = items.select("item", F.posexplode("seeds").alias("start", "seed"))
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    templates = (
        skew_safe_join(
            seeds,
            item_counts.filter(F.col("items") > TEMPLATE_ITEMS),
            ["seed"],
            "inner",
        )
        .groupBy("item")
        .agg(F.collect_list("start").alias("template"))
    )
    below_threshold = count_covered_positions(
        F.col("template"), min_match
    ) < min_coverage * F.size("tokens")
    assumed_starts = (
        F.when(below_threshold, F.col("template")).otherwise(F.array()).alias("given")
    )
    items = materialize(
        items.join(templates, "item", "left").select(*items.columns, assumed_starts)
    )
    seeds = items.select("item", "given", F.posexplode("seeds").alias("start", "seed"))
    join_seeds = seeds.filter("NOT array_contains(given, start)").drop("given")
    return items.drop("seeds"), materialize(join_seeds)


def _tile_candidate_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    """Run greedy string tiling on each document against each of its candidate items."""
    for batch in batches:
        for row_index in range(len(batch)):
            row = batch.slice(row_index, 1)
            (doc_tokens,), items = tokenize(row["text"]), row["items"].flatten()
            patterns = (tokens.values.to_numpy() for tokens in items.field("tokens"))
            tiles = [
                find_greedy_tiles(pattern.view(np.uint64), doc_tokens, min_match)
                for pattern in patterns
            ]
            yield pa.record_batch(
                {
                    "key": row["key"].take([0] * len(items)),
                    "item_id": items.field("item_id"),
                    "item_tokens": items.field("tokens").value_lengths(),
                    "tiles": pa.array(tiles, pa.list_(_TILE)),
                }
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return a (key, item_id, coverage, tiles) row for each benchmark item found in a document.

    Coverage is the fraction of the item's tokens in tiles of at least ``min_match`` tokens, and
    must reach ``min_coverage``. Tiles are (item_start, doc_start, length), measured in tokens.
    Case and punctuation are ignored. Null items and items shorter than ``min_match`` never match.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive and min_coverage above 0 and at most 1"
        )

    def find_matches() -> DataFrame:
        items, item_seeds = _prepare_benchmark_items(benchmark, min_match, min_coverage)
        key = document_key(documents).alias("key")
        make_kernel = partial(
            _make_seed_kernel, min_match, _build_seed_filter(item_seeds)
        )
        max_coverage = count_covered_positions(
            F.concat("starts", "given"), min_match
        ) / F.size("tokens")
        candidates = materialize(
            map_column(
                documents, [key], _valid_utf8_text(), make_kernel, "seeds array<bigint>"
            )
            .select("key", F.explode(F.array_distinct("seeds")).alias("seed"))
            .join(item_seeds, "seed")
            .groupBy("key", "item")
            .agg(F.collect_set("start").alias("starts"))
            .join(items, "item")
            .filter(max_coverage >= min_coverage)
            .groupBy("key")
            .agg(
                F.collect_list(F.struct("item_id", "tokens")).alias("items"),
                F.sum(F.size("tokens")).alias("size"),
            )
        )
        # Estimate the broadcast size in rows: eight tokens are about the size of one narrow row.
        estimated_rows = candidates.agg(F.sum(F.expr("size DIV 8 + 1"))).first()[0] or 0
        pairs = documents.select(key, _valid_utf8_text().alias("text")).join(
            broadcast_if_small(candidates, estimated_rows), "key"
        )
        dtypes = dict(pairs.dtypes) | dict(items.dtypes)
        tiled = pairs.mapInArrow(
            partial(_tile_candidate_pairs, min_match=min_match),
            f"key {dtypes['key']}, item_id {dtypes['item_id']}, item_tokens int, "
            "tiles array<struct<item_start int, doc_start int, length int>>",
        )
        covered_tokens = F.aggregate(
            "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
        )
        coverage = (covered_tokens / F.col("item_tokens")).alias("coverage")
        return tiled.select("key", "item_id", coverage, "tiles").filter(
            F.col("coverage") >= min_coverage
        )

    return materialize_steps(documents.sparkSession, find_matches)


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, max ``coverage`` and sorted ``item_ids`` per document.

    Clean documents, including null or empty ones, have null coverage and empty ``item_ids``.
    """
    matches_by_doc = matches.groupBy("key").agg(
        F.max("coverage").alias("coverage"), F.collect_set("item_id").alias("item_ids")
    )
    return (
        documents.select(document_key(documents).alias("key"))
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            "coverage",
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents listed in ``matches`` from ``find_contamination``, keeping all columns."""
    return anti_join_documents(documents, matches)
