"""Dealing rows into equal shards so that linked rows mostly share one, by balanced label propagation.

Every linked row asks for the shard that holds most of its neighbours. The requests between two shards
are granted, best first, as far as they cancel out or the target has room, so no shard ever overflows
(Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013). Rows
without links care for no shard, and fill the room that is left. Only built-in functions are used.
"""

from itertools import accumulate, count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import POSITION
from shelfwise.llm.documents import unpack_rows
from shelfwise.plans.components import build_star_edges
from shelfwise.plans.ranking import numbered, with_global_position
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage


def build_duplicate_text_edges(docs: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the ids of documents with equal texts: a star for each group. Null texts have none."""
    digests = docs.filter(F.isnotnull("text")).select(
        "doc_id", F.unhex(F.md5("text")).alias("digest")
    )
    return build_star_edges(stage(digests).rows, "doc_id", ["digest"])


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_sweeps: int | None = None
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, gapless from 0 within a shard in a pseudo-random order.

    The shards' row counts are at most one apart. ``links`` are undirected pairs ``(a, b)`` of ``doc_id``.
    Moving stops when a sweep of each kind of precedence has gained no link, or after ``max_sweeps`` if given.
    All columns are shuffled with their rows, so leave out wide ones; ``shard`` and ``slot`` are replaced.

    Every row gets a slot of its own. Rows with a null id have no links, and of rows that share an id
    one carries its links. Repeated links count once; those with a null, unknown or equal end not at all.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = stage(
        docs.select(
            "doc_id",
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    nodes = rows.rows.groupBy(F.col("doc_id").alias("node")).agg(
        F.min("row_no").alias("row_no")
    )
    edges = stage(_symmetrize_edges(links, nodes))
    capacities = [
        rows.n_rows // n_shards + (shard < rows.n_rows % n_shards)
        for shard in range(n_shards)
    ]

    # Dealing by degree starts the hubs in different shards.
    degrees = (
        edges.rows.groupBy("node").agg(F.count("*").alias("degree")).join(nodes, "node")
    )
    dealt = with_global_position(
        degrees, [F.desc("degree"), F.xxhash64("node"), "node"]
    )
    placed = stage(
        dealt.withColumn("shard", ((F.col(POSITION) - 1) % n_shards).cast("int")).drop(
            POSITION
        )
    )
    fewest_cut = _count_cut_edges(edges.rows, placed)
    n_idle = 0
    for sweep in islice(count(), max_sweeps):
        requests = stage(_propose_moves(edges.rows, placed, sweep))
        if not requests.n_rows:
            break
        moves = stage(
            _select_moves(
                requests.rows, _get_remaining_capacity(placed.rows, capacities)
            )
        )
        moved = placed.rows.join(moves.for_join(), "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        previous = placed
        placed = stage(moved.select(placed.rows.columns))
        for used in (previous, requests, moves):
            used.release()
        # Moves made at once can undo each other, so only counting the links ensures an end.
        n_cut = _count_cut_edges(edges.rows, placed)
        fewest_cut, n_idle = min(n_cut, fewest_cut), (
            0 if n_cut < fewest_cut else n_idle + 1
        )
        if not n_cut or n_idle == 2:
            break

    joined = rows.rows.join(
        placed.for_join().select("row_no", "shard"), "row_no", "left"
    )
    unlinked = with_global_position(
        joined.filter("shard IS NULL"), [F.xxhash64("doc_id"), "doc_id", "row_no"]
    )
    filled = unlinked.withColumn(
        "shard",
        _bisect_cumulative_sizes(
            F.col(POSITION), _get_remaining_capacity(placed.rows, capacities)
        ),
    )
    sharded = joined.filter("shard IS NOT NULL").unionByName(filled.drop(POSITION))
    slotted = numbered(
        sharded, ["shard"], [F.xxhash64("shard", "doc_id"), "doc_id", "row_no"]
    )
    return unpack_rows(slotted, shard=F.col("shard"), slot=F.col(POSITION) - 1)


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, neighbour)`` in both directions, for the links between two different known ids."""
    known = stage_lookup_table(nodes.select("node"))
    usable = links.select("a", "b").filter("a != b")
    usable = usable.join(known.toDF("a"), "a", "left_semi").join(
        known.toDF("b"), "b", "left_semi"
    )
    return usable.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    ).distinct()


def _get_remaining_capacity(placed: DataFrame, capacities: list[int]) -> list[int]:
    """How many more rows each shard can take."""
    loads = dict(placed.groupBy("shard").count().collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _count_cut_edges(edges: DataFrame, placed: Staged) -> int:
    """How many edges lead from one shard to another."""
    shards = placed.for_join().select("node", "shard")
    ends = edges.join(shards, "node").join(
        shards.toDF("neighbour", "their_shard"), "neighbour"
    )
    return ends.filter("shard != their_shard").count()


def _propose_moves(edges: DataFrame, placed: Staged, sweep: int) -> DataFrame:
    """``(node, shard, target, gain)`` for the nodes that have more neighbours in another shard than in their own.

    Neighbours that moved towards each other would only trade places. So a node waits while a neighbour
    in its target that has precedence wants to move too: in turn one of lower degree, or a random one.
    """
    around = edges.join(
        placed.for_join().select("node", "shard").toDF("neighbour", "target"),
        "neighbour",
    )
    votes = around.groupBy("node", "target").count().join(placed.for_join(), "node")
    best = F.max(F.struct("count", F.xxhash64(F.lit(sweep), "target"), "target"))
    at_home = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    options = votes.groupBy("node", "shard", "degree").agg(
        best["target"], best["count"] - at_home
    )
    turn = F.struct(
        (F.col("degree") * ((sweep + 1) % 2)).alias("rank"),
        F.xxhash64(F.lit(sweep), "node").alias("lot"),
    )
    wishes = stage(
        options.toDF("node", "shard", "degree", "target", "gain")
        .filter("gain > 0")
        .withColumn("turn", turn)
    )
    if not wishes.n_rows:
        return wishes.rows

    others = (
        wishes.for_join()
        .select("node", "shard", "turn")
        .toDF("neighbour", "their_shard", "their_turn")
    )
    pairs = edges.join(wishes.for_join(), "node").join(others, "neighbour")
    waiting = (
        pairs.filter("their_shard = target AND their_turn < turn")
        .select("node")
        .distinct()
    )
    return wishes.rows.join(waiting, "node", "left_anti").select(
        "node", "shard", "target", "gain"
    )


def _select_moves(requests: DataFrame, room: list[int]) -> DataFrame:
    """The best requests of each pair of shards: as many as go the other way, and a share of the target's room."""
    route = ["shard", "target"]
    flows = requests.groupBy(*route).agg(F.count("*").alias("asked"))
    both = flows.join(flows.toDF("target", "shard", "returning"), route, "left")
    swapped = F.least("asked", F.zeroifnull("returning"))
    surplus = F.col("asked") - swapped
    earlier = (
        Window.partitionBy("target")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left = F.lit(room)[F.col("target")] - F.zeroifnull(F.sum(surplus).over(earlier))
    quotas = both.select(
        *route, (swapped + F.greatest(F.lit(0), F.least(surplus, left))).alias("quota")
    )
    queued = numbered(requests, route, [F.desc("gain"), F.xxhash64("node"), "node"])
    return (
        queued.join(stage_lookup_table(quotas), route)
        .filter(f"{POSITION} <= quota")
        .select("node", "target")
    )


def _bisect_cumulative_sizes(position: Column, sizes: list[int]) -> Column:
    """The index of the first size at which their running sum reaches ``position``, by bisection."""
    ends = list(accumulate(sizes))

    def among(low: int, high: int) -> Column:
        middle = (low + high) // 2
        if low == high:
            return F.lit(low)
        return F.when(position <= ends[middle], among(low, middle)).otherwise(
            among(middle + 1, high)
        )

    return among(0, len(sizes) - 1)
