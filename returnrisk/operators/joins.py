"""Join strategies for skewed keys and for joins against the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of (word index, bitmask) rows in a broadcast Bloom filter.
FILTER_WORDS = 1 << 22


def _key_types_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Check that key types match, since equal values hash differently as, say, int and bigint."""
    return all(left.schema[key].dataType == right.schema[key].dataType for key in keys)


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``table`` with one row per key.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not the case for a table just aggregated on the join key. Also joining on the key's
    hash forces that shuffle, and gives the sort a cheap, selective leading column.
    """
    if not _key_types_match(rows, table, on):
        return rows.join(table, list(on), how)
    key_hash = F.hash(*on)
    joined = rows.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), ["_route", *on], how
    )
    return joined.drop("_route")


def _bloom_filter_bits(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits in that word."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"1L << int({hash_sql} >>> {offset} & 63)" for offset in (40, 48, 56)
    )
    return F.expr(f"{hash_sql} & {FILTER_WORDS - 1}"), F.expr(mask_sql)


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` matching ``keys`` or a false-positive key, without shuffling them.

    The Bloom filter has a bounded size, so it can be broadcast for any number of keys. At ten
    million keys the false positive rate is below 1%. Use it to prefilter a large table before
    an exact join, or where reprocessing extra keys is idempotent.
    """
    if not _key_types_match(rows, keys, keys.columns):
        return rows.join(keys, keys.columns, "left_semi")
    word_index, mask = _bloom_filter_bits(keys.columns)
    bloom_filter = (
        keys.dropna()
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.dropna(subset=keys.columns).join(
        F.broadcast(bloom_filter), may_match, "left_semi"
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` exactly, using a Bloom prefilter to minimize the shuffle."""
    return bloom_filter_by_keys(rows, keys).join(
        keys.distinct(), keys.columns, "left_semi"
    )
