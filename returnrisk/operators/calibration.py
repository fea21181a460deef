"""Calibrate model scores to fraud probabilities using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent score bands until fraud rates strictly
increase with score. The result is independent of merge order, so each task pools its own score
range, and only the remaining bands are shuffled into progressively fewer, wider partitions.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.ordered import with_row_number
from returnrisk.operators.skew import Workload
from returnrisk.schemas import LABEL
from returnrisk.scratch import materialize

# Number of range partitions merged into each partition of the next pass.
_FAN_IN = 16


def _pool_adjacent_violators(bands_df: DataFrame) -> DataFrame:
    """Merge bands within each partition until every model's fraud rates strictly increase.

    The result is materialized. A task holds only the merged bands in memory. Their rates are
    distinct fractions, so ``n`` returns produce at most about ``n ** (2 / 3)`` bands, or about
    ``n ** (1 / 3)`` with noisy labels.
    """

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = []
        for batch in batches:
            for model, min_score, max_score, row_count, fraud_count in zip(
                *batch.to_pydict().values()
            ):
                while stack:
                    prev_model, prev_min_score, _, prev_row_count, prev_fraud_count = (
                        stack[-1]
                    )
                    # Compare rates by integer cross-multiplication so rounding cannot affect merges.
                    if (
                        prev_model != model
                        or prev_fraud_count * row_count < fraud_count * prev_row_count
                    ):
                        break
                    min_score = prev_min_score
                    row_count = prev_row_count + row_count
                    fraud_count = prev_fraud_count + fraud_count
                    stack.pop()
                stack.append((model, min_score, max_score, row_count, fraud_count))
        if stack:
            yield pa.record_batch(list(map(list, zip(*stack))), schema=batch.schema)

    sorted_df = bands_df.sortWithinPartitions("model", "min_score")
    return materialize(sorted_df.mapInArrow(pool_partition, bands_df.schema))


def fit_calibration_bands(scored_df: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares mapping from ``score`` to label for each ``model``.

    Expects scored, labelled returns. Produces one row per band, with a 1-based ``band_no``, the
    minimum and maximum score, row and fraud counts, and ``calibrated_probability``.
    """
    score_counts_df = scored_df.groupBy(
        "model", (F.col("score") + 0.0).alias("score")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_count"),
    )
    count_cols = ["row_count", "fraud_count"]
    bands_df = materialize(
        score_counts_df.selectExpr(
            "model", "score min_score", "score max_score", *count_cols
        )
    )
    workload = Workload.of(bands_df)
    num_partitions = workload.tasks if workload.full_tasks > 1 else 1
    while num_partitions > 1:
        bands_df = _pool_adjacent_violators(
            bands_df.repartitionByRange(num_partitions, "model", "min_score")
        )
        num_partitions //= _FAN_IN
    numbered_df = with_row_number(
        _pool_adjacent_violators(bands_df.repartition("model")),
        ["model"],
        ["min_score"],
        "band_no",
    )
    return numbered_df.selectExpr(
        "model",
        "CAST(band_no AS int) AS band_no",
        "min_score",
        "max_score",
        *count_cols,
        "fraud_count / row_count AS calibrated_probability",
    )
