"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.scratch import Staged, stage_lookup_table, stage


def build_star_edges(
    members: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Build edges ``(a, b)`` from each node to the smallest node in its group, avoiding all-pairs edges."""
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_last"))
        .filter("b < _last")
    )
    return members.join(stage_lookup_table(hubs.drop("_last")), group_cols).select(
        F.col(node_col).alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another. The component ID is one of its nodes.

    Each iteration merges every node into whichever of itself and its neighbours comes first in a
    pseudo-random ordering. Each new ordering removes a constant fraction of the nodes on any graph, so
    even long chains converge in O(log n) iterations. An ordering is used twice, enough to contract any
    star. High-degree nodes are just aggregation keys. This is the randomised contraction algorithm
    of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    mappings: list[Staged] = []
    remaining = _normalize_edges(edges)
    for iteration in count():
        if not remaining.n_rows:
            break
        mappings.append(stage(_merge_targets(remaining.rows, seed=iteration // 2)))
        targets = mappings[-1].for_join()
        contracted = remaining.rows.join(targets.toDF("a", "_a"), "a").join(
            targets.toDF("b", "_b"), "b"
        )
        previous = remaining
        remaining = _normalize_edges(contracted.select("_a", "_b").toDF("a", "b"))
        previous.release()
    if not mappings:
        return remaining.rows.toDF("node", "component")

    labels = mappings[0].rows
    for mapping in mappings[1:]:
        joined = labels.join(
            mapping.for_join().toDF("component", "_next"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("_next", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> Staged:
    return stage(
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(priority_a <= priority_b, F.col("a"))
        .otherwise(F.col("b"))
        .alias("target"),
        F.least(priority_a, priority_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", "priority").alias("component")
    )
