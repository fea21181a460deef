"""Fill in missing bins in binned counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify_counts(
    counts: DataFrame, by: Sequence[str], index_col: str, num_bins: int
) -> DataFrame:
    """Return one row per group and bin in 0..num_bins-1, filling missing counts with 0.

    ``counts`` has at most one row per group and bin, so a group never exceeds ``num_bins`` rows.
    """
    measures = [name for name in counts.columns if name not in (*by, index_col)]
    counts_by_bin = F.map_from_entries(
        F.collect_list(F.struct(index_col, F.struct(*measures)))
    )
    bin_indices = F.sequence(F.lit(0), F.lit(num_bins - 1))
    dense_counts = F.transform(bin_indices, lambda i: F.try_element_at("cells", i))
    return (
        counts.groupBy(*by)
        .agg(counts_by_bin.alias("cells"))
        .select(*by, F.posexplode(dense_counts).alias(index_col, "cell"))
        .selectExpr(
            *by,
            index_col,
            *[f"coalesce(cell.{name}, 0) AS {name}" for name in measures],
        )
    )
