"""Cluster similar items that share buckets, avoiding all-pairs comparison of near-duplicates.

Only connected components are needed, so items that are already connected are not compared. Each bucket's
members are first compared with one hub, which connects a large cluster in linear time. Members still outside
the bucket's main group are then compared with the rest of the bucket, so no edge between groups is missed.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.components import connected_components
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
TILE_KEY = ["key", "tile_row", "tile_column"]

# Hashes rarely repeat, so skip Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": False}
# Each side of a tile has about _TILE_ROWS members, or fewer if their total size would exceed _TILE_SIZE.
_TILE_ROWS, _TILE_SIZE = 1024, 1 << 23
# Try more hubs while pending comparisons per member exceed this and each attempt cuts them below the fraction that follows.
_OPEN_PER_MEMBER = 2
_USEFUL_SHRINKAGE = 0.7


def assign_nodes(items: DataFrame) -> DataFrame:
    """Stage items and assign one ``node`` per distinct ``digest``. ``is_leader`` marks one representative per node."""
    indexed = stage(
        items.withColumn("item", F.monotonically_increasing_id()),
        _NO_DICTIONARY_OPTIONS,
    )
    id_bounds = indexed.rows.groupBy("digest").agg(
        F.min("item").alias("first"), F.max("item").alias("last")
    )
    joined = indexed.rows.join(
        stage_lookup_table(id_bounds.filter("first < last").drop("last")),
        "digest",
        "left",
    )
    node = F.coalesce("first", "item")
    with_nodes = joined.withColumns({"node": node, "is_leader": node == F.col("item")})
    staged = stage(with_nodes.drop("digest", "first", "item"), _NO_DICTIONARY_OPTIONS)
    indexed.release()
    return staged.rows


def select_pair_nodes(pairs: Staged) -> DataFrame:
    """Return both endpoints of each pair as ``node``, for a semi join. The result takes no more space than the pairs."""
    nodes = pairs.rows.select(F.explode(F.array("a", "b")).alias("node"))
    return F.broadcast(nodes) if pairs.is_small else nodes.distinct()


def join_node_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both nodes of each pair ``(a, b)``, as the structs ``left`` and ``right``."""
    node_structs = details.select("node", F.struct("*")).hint("merge")
    return pairs.join(node_structs.toDF("a", "left"), "a").join(
        node_structs.toDF("b", "right"), "b"
    )


def find_connected_groups(
    postings: DataFrame,
    sketches: DataFrame,
    verify_pairs: Callable[[Staged], DataFrame],
    find_tile_edges: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``(node, group)`` for nodes with an edge. A group is a connected component, identified by one member.

    ``postings`` are ``(key, node, size, reach)`` and ``sketches`` are ``(node, bits, slack)``. Two nodes
    share an edge if they have postings with the same key, neither size exceeds the other's reach, the Hamming
    distance of their sketches is at most the sum of their slacks, and ``verify_pairs`` accepts the pair.

    If many false positives pass the sketch filter, supply ``find_tile_edges`` to avoid materialising them. It takes
    the two sides from ``_split_into_tiles`` and returns edges ``(a, b)`` among the pairs the hubs left unresolved.
    """
    members = stage(_filter_shared_postings(postings))
    comparison_budget = _OPEN_PER_MEMBER * members.n_rows
    groups = members.rows.select("node", "group").limit(0)
    prev_pending = float("inf")
    for attempt in count():
        buckets = stage(
            _find_multi_group_buckets(members.rows, attempt),
            open=F.sum(F.col("n_outside") * F.col("n_members")),
        )
        if not buckets.n_rows:
            return groups
        n_pending = buckets.figures["open"]
        is_last = (
            attempt > 0
            and not comparison_budget < n_pending < _USEFUL_SHRINKAGE * prev_pending
        )
        unresolved = members.rows.join(buckets.for_join(), "key")
        if is_last and find_tile_edges:
            return stage_lookup_table(
                _merge_groups(
                    groups, find_tile_edges(*_split_into_tiles(unresolved, sketches))
                )
            )
        pairs = stage(
            (_generate_remaining_pairs if is_last else _generate_hub_pairs)(
                unresolved, sketches
            )
        )
        if pairs.n_rows:
            groups = stage_lookup_table(_merge_groups(groups, verify_pairs(pairs)))
        if is_last:
            return groups
        # Drop two-member buckets: their only pair was already checked as the hub pair.
        prev_members = members
        members = stage(
            assign_groups(members.rows.filter("bucket_size > 2").drop("group"), groups)
        )
        prev_members.release()
        # The most central hub may match nothing in its bucket, so a poor first attempt must not rule out random hubs.
        prev_pending = n_pending if attempt else prev_pending


def assign_groups(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group`` of each item's ``node``. A node without edges forms a singleton group."""
    return items.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose key is shared. ``company`` measures a node's centrality as the total size of its buckets."""
    bucket_sizes = (
        postings.groupBy("key")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    return postings.join(stage_lookup_table(bucket_sizes), "key").withColumns(
        {"company": centrality, "group": F.col("node")}
    )


def _find_multi_group_buckets(members: DataFrame, attempt: int) -> DataFrame:
    """Return buckets with multiple groups, each with a hub: the most central member at first, then a random one."""
    hub_score = (
        F.xxhash64(F.lit(attempt), "key", "node") if attempt else F.col("company")
    )
    hub = F.struct(hub_score.alias("merit"), "node", "group", "size", "reach")
    group_stats = members.groupBy("key", "group").agg(
        F.count("*").cast("double").alias("n"), F.max(hub).alias("hub")
    )
    buckets = group_stats.groupBy("key").agg(
        F.max("hub").alias("hub"),
        F.max_by("group", "n").alias("main_group"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
    )
    return buckets.filter("n_outside > 0")


def _generate_hub_pairs(contested: DataFrame, sketches: DataFrame) -> DataFrame:
    candidates = contested.filter(
        "group != hub.group AND size <= hub.reach AND hub.size <= reach"
    )
    pairs = candidates.select(
        F.col("node").alias("a"), F.col("hub.node").alias("b")
    ).distinct()
    return (
        join_node_details(pairs, sketches)
        .filter(_sketches_within_tolerance())
        .select("a", "b")
    )


def _split_into_tiles(
    contested: DataFrame, sketches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split buckets into bounded-size tiles that pair members outside the main group with all members.

    Both sides have the ``TILE_KEY`` columns and a posting: ``left`` for outside members, ``right`` for all members.
    """
    rows_per_side = F.least(F.lit(_TILE_ROWS), F.ceil(_TILE_SIZE / F.col("hub.size")))
    members = stage(
        contested.withColumn("side", rows_per_side).drop("hub").join(sketches, "node")
    ).rows
    is_outside = F.col("group") != F.col("main_group")
    posting = F.struct(
        "node",
        "group",
        "size",
        "reach",
        "bits",
        "slack",
        is_outside.alias("is_outside"),
    )

    def hash_to_tile_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / F.col("side")))

    def explode_tile_indices(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / F.col("side")) - 1)
        )

    left = members.filter(is_outside).select(
        "key",
        hash_to_tile_index("n_outside"),
        explode_tile_indices("n_members"),
        posting,
    )
    right = members.select(
        "key",
        explode_tile_indices("n_outside"),
        hash_to_tile_index("n_members"),
        posting,
    )
    return left.toDF(*TILE_KEY, "left"), right.toDF(*TILE_KEY, "right")


def _generate_remaining_pairs(contested: DataFrame, sketches: DataFrame) -> DataFrame:
    left, right = _split_into_tiles(contested, sketches)
    return (
        left.join(right.hint("merge"), TILE_KEY)
        .filter(
            "left.group != right.group AND (left.node < right.node OR NOT right.is_outside)"
        )
        .filter("left.size <= right.reach AND right.size <= left.reach")
        .filter(_sketches_within_tolerance())
        .select(
            F.least("left.node", "right.node").alias("a"),
            F.greatest("left.node", "right.node").alias("b"),
        )
        .distinct()
    )


def _sketches_within_tolerance() -> Column:
    xor_words = (
        F.col("left.bits")[word].bitwiseXOR(F.col("right.bits")[word])
        for word in range(SKETCH_WORDS)
    )
    return sum(map(F.bit_count, xor_words)) <= F.col("left.slack") + F.col(
        "right.slack"
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by new edges and return the updated ``(node, group)`` mapping."""
    for endpoint in ("a", "b"):
        edges = edges.join(groups.toDF(endpoint, "group"), endpoint, "left").withColumn(
            endpoint, F.coalesce("group", endpoint)
        )
        edges = edges.drop("group")
    group_mapping = stage_lookup_table(connected_components(edges)).toDF(
        "group", "merged"
    )
    remapped = groups.join(group_mapping, "group", "left").select(
        "node", F.coalesce("merged", "group").alias("group")
    )
    return remapped.unionByName(
        group_mapping.toDF("node", "group").join(groups, "node", "left_anti")
    )
