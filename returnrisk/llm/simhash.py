"""Near-duplicate detection using SimHash fingerprints, joined on Golay-code keys.

Texts are read once and never shuffled. Fingerprints are deduplicated before comparison, so exact
duplicates add no comparisons. Distinct fingerprints are self-joined within buckets defined by
their ``golay`` keys, and each bucket emits only a spanning forest of its verified edges. Skewed
buckets are split into sub-buckets, and each pair of sub-buckets is joined separately. Connectivity
within the distance threshold is preserved, so the groups are exactly the connected components.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm import golay
from returnrisk.llm.arrays import as_bytes, run_start_mask, map_column
from returnrisk.llm.corpus import (
    document_key,
    prepare_join_table,
    semi_join_documents,
    anti_join_documents,
)
from returnrisk.operators.components import connected_components
from returnrisk.operators.joins import skew_safe_join
from returnrisk.scratch import materialize

SEED = 42
HASH_BATCH_SIZE = 1 << 16
SAMPLES_PER_PART = 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 shingle hashes as a signed int; tied bits are 0."""
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def fingerprint_documents(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``key`` and signed 64-bit ``fingerprint`` of each document."""

    def kernel(texts: pa.Array) -> list:
        return [
            [
                compute_simhash(text, shingle_words)
                for text in as_bytes(texts).to_pylist()
            ]
        ]

    key = document_key(documents).alias("key")
    return map_column(
        documents, [key], F.col("text"), lambda: kernel, "fingerprint bigint"
    )


def _explode_bucket_keys(fingerprints_df: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = golay.generate_fuzzy_keys(batch["fingerprint"].to_numpy())
            yield pa.record_batch(list(columns), names=["bucket", "fingerprint"])

    return fingerprints_df.mapInArrow(
        generate_keys, "bucket bigint, fingerprint bigint"
    )


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, sub_bucket_size: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows where any two fingerprints sharing a key share a bucket.

    The number of sub-buckets per key is estimated from a sample. The estimate only affects load
    balancing: every pair of sub-buckets gets a bucket, however many there are.
    """
    sample_modulus = max(1, sub_bucket_size // SAMPLES_PER_PART)
    sample_df = fingerprints_df.filter(
        F.pmod(F.hash("fingerprint"), F.lit(sample_modulus)) == 0
    )
    num_sub_buckets = F.ceil(F.count("*") * sample_modulus / sub_bucket_size).alias(
        "parts"
    )
    skewed_buckets_df = (
        _explode_bucket_keys(sample_df)
        .groupBy("bucket")
        .agg(num_sub_buckets)
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_salt = F.col("other")
    salted_bucket = F.xxhash64(
        "bucket", F.least(salt, other_salt), F.greatest(salt, other_salt)
    )
    return (
        _explode_bucket_keys(fingerprints_df)
        .join(prepare_join_table(skewed_buckets_df), "bucket", "left")
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "bucket",
            F.when(other_salt.isNull(), F.col("bucket")).otherwise(salted_bucket),
        )
        .select("bucket", "fingerprint")
    )


def _iter_bucket_members(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the fingerprints of each multi-row or final bucket. Input must be sorted by bucket."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        starts = np.flatnonzero(run_start_mask(buckets))
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield fingerprints[starts[i] : starts[i + 1]]
        buckets = buckets[starts[-1] :]
        fingerprints = fingerprints[starts[-1] :]
    yield fingerprints


def _iter_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from the smallest fingerprint in each connected component to its other members.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    """
    unvisited = np.sort(fingerprints)
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            is_adjacent = distances.min(axis=0) <= max_distance
            frontier = unvisited[is_adjacent]
            unvisited = unvisited[~is_adjacent]
            yield from zip(repeat(root), frontier.tolist())


def _iter_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges = (
        edge
        for fingerprints in _iter_bucket_members(batches)
        for edge in _iter_spanning_edges(fingerprints, max_distance)
    )
    while edge_batch := set(islice(edges, HASH_BATCH_SIZE)):
        columns = [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)]
        yield pa.record_batch(columns, names=["low", "high"])


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 4, sub_bucket_size: int = 1024
) -> DataFrame:
    """Add ``leader``, the representative fingerprint of each row's connected component.

    ``df`` is read twice. A task compares about ``2 * sub_bucket_size`` fingerprints at a time.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Set the partition count explicitly, since this small input is about to expand roughly 100x.
    distinct_df = materialize(df.select("fingerprint").distinct()).repartition(
        num_partitions, "fingerprint"
    )
    edges_df = (
        _assign_bounded_buckets(distinct_df, sub_bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_iter_verified_edges, max_distance=max_distance),
            "low bigint, high bigint",
        )
    )
    components_df = connected_components(materialize(edges_df.distinct()))
    joined_df = skew_safe_join(
        df, components_df.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return joined_df.withColumn("leader", F.coalesce("leader", "fingerprint"))


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its cluster's smallest key, ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints_df = materialize(fingerprint_documents(documents, shingle_words))
    clustered_df = materialize(cluster_fingerprints(fingerprints_df, max_distance))
    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    min_keys_df = clustered_df.groupBy("leader").agg(
        F.min(nulls_last)["key"].alias("first")
    )
    return skew_safe_join(clustered_df, min_keys_df, ["leader"], "inner")


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle. Null or blank text has fingerprint zero and is
    matched like any other. Fingerprints match if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest ID in the connected component, and is null
    only if all of its IDs are null.
    """
    return _cluster_documents(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, with all its columns.

    Ties are broken by the lowest text hash. Among rows with the same ID and text, an arbitrary
    one is kept.
    """
    duplicate_keys_df = materialize(
        _cluster_documents(documents, shingle_words, max_distance)
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_df = anti_join_documents(documents, duplicate_keys_df)
    deduplicated_df = (
        semi_join_documents(documents, duplicate_keys_df.filter("stays"))
        .groupBy(document_key(documents))
        .agg(F.first(F.struct("*")).alias("document"))
    )
    return unique_df.union(deduplicated_df.select("document.*"))
