"""Parquet tables that are written incrementally, with one partition per batch.

Batch N is written to ``batch=N`` and depends only on its input and the partitions before N.
Retrying it after a failure therefore overwrites it with the same rows, which gives exactly-once
semantics on plain Parquet, and no batch rewrites data from earlier batches.

Files are sorted by a hash bucket of the lookup key. Lookups filter on the buckets they need, so
Parquet can use its page statistics to skip the rest.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.times import as_date
from returnrisk.operators.joins import semi_join_keys, bloom_filter_by_keys
from returnrisk.operators.ordered import top_n_per_group
from returnrisk.schemas import to_ddl
from returnrisk.scratch import materialize
from returnrisk.sources.files import SharedPath
from returnrisk.sources.store import Store, replacing_writer

BATCH = "batch"
REMOVED = "is_removed"

NUM_BUCKETS = 4096
PAGE_ROWS = 2000
MAX_RANGES = 64

# Minimum batches between compactions. The deltas must also be at least as large as the snapshot.
COMPACT_AFTER = 8

_BUCKET, _DAY = "stored_bucket", "stored_day"


def _join_with_or(conditions: Sequence[str]) -> str:
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    return f"({_join_with_or(conditions[::2])} OR {_join_with_or(conditions[1::2])})"


def _build_pushdown_filter(name: str, value_expr: Column, rows: DataFrame) -> str:
    """Build a pushdown predicate matching column ``name`` to ``value_expr``'s values in ``rows``.

    Values are merged into ranges across the smallest gaps, so false positives are possible.
    """
    values = sorted(rows.agg(F.collect_set(value_expr)).first()[0])
    gaps = sorted(pairwise(values), key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [*values[:1], *(n for a, b in gaps if b > a + 1 for n in (a, b)), *values[-1:]]
    )
    ranges = zip(bounds[::2], bounds[1::2])
    predicates = [
        f"{name} = {a}" if a == b else f"{name} >= {a} AND {name} <= {b}"
        for a, b in ranges
    ]
    return _join_with_or(predicates)


class BatchTable:
    """An append-only table that supports lookups on the ``found_by`` columns."""

    def __init__(
        self,
        store: Store,
        name: str,
        columns: Mapping[str, str],
        found_by: Sequence[str] = (),
    ):
        self.store = store
        self.name = name
        self.columns = dict(columns)
        self.found_by = list(found_by)
        # Derived integer columns stored with each row for data skipping.
        self._guides: dict[str, Column] = {}
        if found_by:
            key_cols = [F.col(key).cast(columns[key]) for key in found_by]
            self._guides[_BUCKET] = F.pmod(
                F.xxhash64(*key_cols), F.lit(NUM_BUCKETS)
            ).cast("int")

    def _folder(self, batch_id: int) -> SharedPath:
        return self.store.path(f"{self.name}/{BATCH}={batch_id}")

    def _scan(self, *paths: SharedPath) -> DataFrame:
        schema = {**self.columns, **dict.fromkeys(self._guides, "int"), BATCH: "bigint"}
        options = {"basePath": str(self.store.path(self.name))} if paths else {}
        return (
            self.store.spark.read.schema(to_ddl(schema))
            .options(**options)
            .parquet(*map(str, paths))
        )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        cast_cols = [F.col(name).cast(dtype) for name, dtype in self.columns.items()]
        output_df = rows.select(
            *cast_cols, *[expr.alias(name) for name, expr in self._guides.items()]
        )
        sorted_df = (
            output_df.sortWithinPartitions(*self._guides) if self._guides else output_df
        )
        writer = replacing_writer(sorted_df).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.parquet(str(self._folder(batch_id)))
        return self.of_batch(batch_id)

    def has(self, batch_id: int) -> bool:
        return self._folder(batch_id).is_committed()

    def last_batch(self, below: float = float("inf")) -> int:
        """Return the highest committed batch ID less than ``below``, or -1 if there is none."""
        batch_ids = self.store.path(self.name).numbers(f"{BATCH}=")
        return next((n for n in reversed(batch_ids) if n < below and self.has(n)), -1)

    def of_batch(self, batch_id: int) -> DataFrame:
        return self._scan(self._folder(batch_id)).select(*self.columns)

    def before(self, batch_id: int, condition: str = "true") -> DataFrame:
        """Return the rows from all earlier batches, including the ``batch`` column."""
        table_path = self.store.path(self.name)
        table_path.make_folder()
        df = self._scan(table_path).filter(F.col(BATCH) < batch_id)
        return df.filter(condition).drop(*self._guides)

    def _in_buckets_of(self, keys: DataFrame) -> str:
        return _build_pushdown_filter(
            _BUCKET, self._guides[_BUCKET], keys.dropna(subset=self.found_by)
        )

    def find(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the rows from earlier batches that match ``keys`` on the ``found_by`` columns."""
        candidates_df = self.before(batch_id, self._in_buckets_of(keys))
        return semi_join_keys(candidates_df, keys.select(*self.found_by)).select(
            *self.columns
        )

    def read(self) -> DataFrame:
        return self.before(self.last_batch() + 1).drop(BATCH)


class DeduplicatedTable(BatchTable):
    """An append-only table that deduplicates by key, regardless of how late duplicates arrive.

    Duplicates share the same ``time`` value, so a batch is only compared with stored rows from the
    same dates. A watermark would drop late rows instead, and deduplicating without one would keep
    every key ever seen in the state store.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        time: str,
        found_by: Sequence[str] = (),
    ):
        super().__init__(store, name, columns, found_by)
        self.keys = list(keys)
        self._guides[_DAY] = F.unix_date(as_date(time))

    def unseen(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and drop keys already stored by earlier batches."""
        deduplicated_df = rows.dropDuplicates(self.keys)
        if batch_id == 0:
            return deduplicated_df
        candidates_df = self.before(
            batch_id, _build_pushdown_filter(_DAY, self._guides[_DAY], rows)
        )
        seen_keys_df = bloom_filter_by_keys(
            candidates_df.select(*self.keys), rows.select(*self.keys)
        )
        return deduplicated_df.join(seen_keys_df, self.keys, "left_anti")

    def from_day_of(self, batch_id: int, start: datetime) -> DataFrame:
        """Return rows from earlier batches whose ``time`` is on or after the date of ``start``."""
        epoch_day = (start.date() - date(1970, 1, 1)).days
        return self.before(batch_id, f"{_DAY} >= {epoch_day}").select(*self.columns)

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write and return one row for each new key."""
        return self.write(batch_id, self.unseen(batch_id, rows))


class UpsertTable(BatchTable):
    """A merge-on-read table of upserts and deletes, resolved to the latest batch for each key.

    Once the deltas since the last snapshot are as large as that snapshot, the current rows are
    compacted into a new one, which readers then start from. Reads therefore scan at most about
    twice the table's size, and compaction costs no more than writing the deltas did.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(store, name, {**columns, REMOVED: "boolean"}, keys)
        self.keys = list(keys)
        self.compact_after = compact_after
        snapshot_schema = {**self.columns, "changed_in": "bigint"}
        self._copies = BatchTable(store, f"compacted/{name}", snapshot_schema, keys)

    def _in_force(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        snapshot_id = self._copies.last_batch(below=batch_id)
        changes_df = self._scan(
            *[self._folder(n) for n in range(snapshot_id + 1, batch_id) if self.has(n)]
        )
        if snapshot_id >= 0:
            snapshot_df = self._copies._scan(self._copies._folder(snapshot_id)).drop(
                BATCH
            )
            changes_df = changes_df.unionByName(
                snapshot_df.withColumnRenamed("changed_in", BATCH)
            )
        if keys_df is not None:
            changes_df = bloom_filter_by_keys(
                changes_df.filter(self._in_buckets_of(keys_df)),
                keys_df.select(*self.keys),
            )
        latest_df = top_n_per_group(
            changes_df.drop(_BUCKET), self.keys, [F.desc(BATCH)], 1, "_age"
        )
        return latest_df.filter(~F.col(REMOVED)).drop("_age")

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, deleting those flagged in the optional ``is_removed`` column."""
        changes_df = (
            rows if REMOVED in rows.columns else rows.withColumn(REMOVED, F.lit(False))
        )
        written_df = super().write(batch_id, changes_df)
        snapshot_id = self._copies.last_batch(below=batch_id)
        if (batch_id - snapshot_id) % self.compact_after == 0:
            delta_bytes = sum(
                self._folder(n).size()
                for n in range(snapshot_id + 1, batch_id + 1)
                if self.has(n)
            )
            if (
                snapshot_id < 0
                or delta_bytes >= self._copies._folder(snapshot_id).size()
            ):
                snapshot_df = self._in_force(batch_id + 1).withColumnRenamed(
                    BATCH, "changed_in"
                )
                self._copies.write(batch_id, snapshot_df)
        return written_df

    def state(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the state before ``batch_id``, optionally pruned to cover at least ``keys_df``.

        Each row includes the ID of the batch that last changed it.
        """
        return self._in_force(batch_id, keys_df).drop(REMOVED)

    def accumulate(self, batch_id: int, increments_df: DataFrame) -> None:
        """Add ``increments_df``, one row per key, to the stored totals for those keys."""
        increments_df = materialize(increments_df)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.keys
        ]
        combined_df = (
            self.state(batch_id, increments_df).drop(BATCH).unionByName(increments_df)
        )
        self.write(batch_id, combined_df.groupBy(*self.keys).agg(*sum_exprs))

    def read(self) -> DataFrame:
        return self.state(self.last_batch() + 1).drop(BATCH)
