"""Skew handling that keeps a hot key, such as a walk-in account, from overloading a single task.

Group sizes are estimated from a bounded random sample. The sample only affects partitioning;
every row is still processed, and results do not depend on it.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from returnrisk.schemas import quote_columns
from returnrisk.scratch import materialize
from returnrisk.session import run_concurrently

MAX_GROUP_ROWS_KEY = "spark.returnrisk.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Maximum number of slice boundaries or skewed keys sent to the executors. Above
# MAX_SLICES * maxGroupRows rows, the group or slice size limit becomes 1 / MAX_SLICES of the table.
MAX_SLICES = 10_000
_SAMPLES_PER_TASK = 16

# A group within one core's share of the rows is not a straggler, so it may exceed the size limit
# by up to this factor.
_TOLERANCE_FACTOR = 8

SLICE_COL = "_slice"
IS_SLICED_COL = "_is_cut"


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, most specific key first for faster sorting."""
    return Window.partitionBy(*reversed(keys))


@dataclass(frozen=True)
class Workload:
    """Partition sizing for a table: row count, per-task row limit, core count and task count."""

    rows: int
    task_rows: int
    cores: int
    tasks: int

    @classmethod
    def of(cls, table: DataFrame, growth: int = 1) -> "Workload":
        """Count ``table`` and size its tasks, given an expected row fan-out of ``growth``."""
        spark = table.sparkSession
        row_count = table.count()
        limit = max(
            int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
            // growth,
            1,
        )
        cores = spark.sparkContext.defaultParallelism
        task_rows = max(limit, math.ceil(row_count / MAX_SLICES))
        return cls(
            row_count, task_rows, cores, tasks=max(cores, math.ceil(row_count / limit))
        )

    @property
    def full_tasks(self) -> float:
        """Number of tasks needed at ``task_rows`` rows each; at most ``MAX_SLICES``."""
        return self.rows / self.task_rows

    @property
    def samples_per_task(self) -> int:
        return min(_SAMPLES_PER_TASK, self.task_rows)

    def sample(self, table: DataFrame) -> DataFrame:
        return table.sample(self.samples_per_task / self.task_rows, seed=0)


def large_groups(
    rows: DataFrame, keys: Sequence[str], work: Workload
) -> DataFrame | None:
    """Return the keys of groups too large to sort in one task, or None if there are none."""
    if work.full_tasks <= 1:
        return None
    tolerance = min(max(1, work.full_tasks / work.cores), _TOLERANCE_FACTOR)
    sample_counts = work.sample(rows.select(*keys)).groupBy(*keys).count()
    skewed_groups = sample_counts.filter(
        F.col("count") > tolerance * work.samples_per_task
    )
    top_keys = skewed_groups.orderBy(F.desc("count")).limit(MAX_SLICES).select(*keys)
    arrow_keys = top_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_keys, top_keys.schema)
        if arrow_keys.num_rows
        else None
    )


def find_skewed_keys[K: Sequence[str]](
    rows: DataFrame, candidates: Sequence[K]
) -> list[K]:
    """Return the candidate grouping keys that produce a group too large for one task."""
    work = Workload.of(rows)
    checks = [partial(large_groups, rows, keys, work) for keys in candidates]
    results = run_concurrently(rows.sparkSession, checks)
    return [
        keys
        for keys, skewed_keys in zip(candidates, results)
        if skewed_keys is not None
    ]


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Apply ``transform(df, small_groups)`` to non-skewed and skewed groups separately.

    Non-skewed groups are repartitioned by ``keys`` first, so all windows over those keys or finer
    ones share a single shuffle. ``rows`` is read several times and must have no null keys.
    ``growth`` is the approximate row fan-out within ``transform``.
    """
    work = Workload.of(rows, growth)
    skewed_keys = large_groups(rows, keys, work)
    if skewed_keys is None:
        return transform(rows.repartition(work.tasks, *keys), True)
    non_skewed = rows.join(F.broadcast(skewed_keys), list(keys), "left_anti")
    skewed = rows.join(F.broadcast(skewed_keys), list(keys), "left_semi")
    repartitioned = non_skewed.repartition(work.tasks, *keys)
    return transform(repartitioned, True).unionByName(transform(skewed, False))


def materialize_if_needed(rows: DataFrame, small_groups: bool) -> DataFrame:
    """Materialize an intermediate result unless ``small_groups`` is set.

    With small groups, the next step skips skew detection and reads its input only once.
    """
    return rows if small_groups else materialize(rows)


def _compute_slice_boundaries(sort_keys: DataFrame) -> list[str]:
    """Return the sorted slice boundaries of skewed groups as JSON strings."""
    work = Workload.of(sort_keys)
    if work.full_tasks <= 1:
        return []
    # Slices are hash partitioned, so keeping them smaller than a task balances the load better.
    samples_per_slice = math.ceil(
        work.samples_per_task * max(1 / 4, work.full_tasks / MAX_SLICES)
    )
    window = Window.partitionBy("_place.group")
    numbered = work.sample(sort_keys).withColumns(
        {
            "number": F.row_number().over(window.orderBy("_place")),
            "size": F.count("*").over(window),
        }
    )
    boundaries = (
        numbered.filter(
            f"size > {work.samples_per_task} AND number % {samples_per_slice} = 0"
        )
        .limit(MAX_SLICES)
        .agg(F.sort_array(F.collect_set("_place")).alias("cuts"))
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return boundaries.select(
        F.transform("cuts", lambda boundary: F.to_json(boundary, json_options))
    ).first()[0]


def slice_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame | None:
    """Split skewed groups into contiguous ranges of ``order``; return None if no group needs it.

    Adds ``SLICE_COL``, which is non-decreasing in sort order and equal for tied rows, and
    ``IS_SLICED_COL``, which flags rows in groups that were split. Those groups have at most
    ``2 * MAX_SLICES`` slices in total.
    """
    # Hash collisions are harmless: the colliding groups just share slice boundaries.
    group_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(
        group_hash.alias("group"), *[col.alias(f"by{i}") for i, col in enumerate(order)]
    )
    keyed = rows.withColumns(
        {"_place": sort_key, SLICE_COL: F.lit(0), IS_SLICED_COL: F.lit(False)}
    )
    boundaries = _compute_slice_boundaries(keyed.select("_place"))
    if not boundaries:
        return None
    # Binary search with one projection per level, so the whole search runs as generated code.
    array_type = ArrayType(keyed.schema["_place"].dataType).simpleString()
    for depth in reversed(range(len(boundaries).bit_length())):
        level = boundaries[(1 << depth) - 1 :: 2 << depth]
        boundary = F.get(
            F.from_json(F.lit(f"[{','.join(level)}]"), array_type), SLICE_COL
        )
        keyed = keyed.withColumn("_cut", boundary).withColumns(
            {
                SLICE_COL: F.expr(f"2 * {SLICE_COL} + if(_cut <= _place, 1, 0)"),
                IS_SLICED_COL: F.expr(
                    f"{IS_SLICED_COL} OR _cut.group <=> _place.group"
                ),
            }
        )
    # The generator blocks predicate pushdown, which would duplicate the search in every filter.
    return keyed.select(
        *quote_columns(rows.columns),
        F.inline(F.array(F.struct(SLICE_COL, IS_SLICED_COL))),
    )


def attach_to_slices(
    sliced: DataFrame, slice_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-slice values for the split groups, which have few enough slices to broadcast."""
    join_key = F.struct(*keys, SLICE_COL)
    lookup = slice_stats.withColumn("_identity", join_key).drop(*keys, SLICE_COL)
    joined = sliced.withColumn("_identity", join_key).join(
        F.broadcast(lookup), "_identity", "left"
    )
    return joined.drop("_identity")
