"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.operators.joins import skew_safe_join
from returnrisk.scratch import materialize, materialize_steps


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each (low, high) edge in both directions, with endpoints ``node`` and ``other``."""
    endpoints_expr = "inline(array(struct(low AS node, high AS other), struct(high AS node, low AS other)))"
    return edges_df.selectExpr("*", endpoints_expr)


def build_undirected_edges(
    rows: DataFrame, src_col: str, dst_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Build undirected (low, high) edges from two columns, excluding self-loops."""
    return rows.filter(F.col(src_col) != F.col(dst_col)).select(
        *scope,
        F.least(src_col, dst_col).alias("low"),
        F.greatest(src_col, dst_col).alias("high"),
    )


def connected_components(edges_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` of the (low, high) edges to ``leader``, its component's representative.

    Each group of the ``scope`` columns is a separate graph. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the first node of its neighbourhood in a
    pseudo-random order, which shrinks any graph, even a long path, by a constant factor per
    iteration. Partial aggregation avoids skew from high-degree nodes. Intermediate results are
    retained until the final result is materialized.
    """

    def relabel(rows: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
        mapping_df = leaders_df.selectExpr(
            *scope, "leader AS _leader", f"node AS {node_col}"
        )
        joined_df = skew_safe_join(rows, mapping_df, [*scope, node_col])
        return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
            "_leader"
        )

    def contract_graph() -> DataFrame:
        leader_mappings, remaining_edges_df = [], edges_df
        for iteration in count():
            candidates_df = symmetrize_edges(remaining_edges_df).withColumn(
                "choice", F.explode(F.array("node", "other"))
            )
            min_hash_node = F.min_by("choice", F.xxhash64(F.lit(iteration), "choice"))
            leaders_df = materialize(
                candidates_df.groupBy(*scope, "node").agg(min_hash_node.alias("leader"))
            )
            leader_mappings.append(leaders_df)
            contracted_df = relabel(
                relabel(remaining_edges_df, "low", leaders_df), "high", leaders_df
            )
            remaining_edges_df = materialize(
                build_undirected_edges(contracted_df, "low", "high", scope).distinct()
            )
            if remaining_edges_df.isEmpty():
                break
        return reduce(
            lambda acc, mapping_df: relabel(mapping_df, "leader", acc),
            reversed(leader_mappings),
        )

    return materialize_steps(edges_df.sparkSession, contract_graph)
