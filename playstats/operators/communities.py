"""Community detection on a bipartite graph of members and the items they chose.

Members and items are alternately assigned to the community with which they share the most links in excess of the
number expected by chance. Ties keep the current assignment, so every move increases the bipartite modularity
(Barber, 2007) and the algorithm converges. The cost is linear in the links: item pairs are never generated.

Each node keeps its link counts per community. An iteration propagates only the nodes that moved, so the many late
iterations with few moves neither shuffle all links nor broadcast all nodes.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, materialize_all, transient

log = logging.getLogger(__name__)

# If moved nodes have more than this fraction of the links, a full recount is cheaper than an incremental update.
_RECOUNT_FRACTION = 0.2


@transient
def item_communities(links: DataFrame) -> DataFrame:
    """Group items into communities such that no node gains by moving. The data determines the community count.

    Args:
        links: Distinct rows with two columns, a member and an item.

    Returns:
        ``item``, its ``community`` ID, its degree (``links``) and its intra-community degree (``links_inside``).
    """
    links = materialize(
        links.toDF("member", "key").withColumn("member", F.xxhash64("member"))
    )
    links = links.withColumn("item", F.when(F.isnotnull("key"), F.xxhash64("key")))
    items = detect_communities(
        materialize(links.select("member", "item")), first_community=F.col("item")
    )[1]
    with_keys = items.join(links.select("item", "key").distinct().hint("merge"), "item")
    return with_keys.select(
        F.col("key").alias("item"), "community", "links", "links_inside"
    )


def detect_communities(
    links: DataFrame, first_community: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Iterate until no item moves, then return the members and the items of ``links`` with their ``community``.

    ``first_community`` is each item's initial community ID and defaults to the item's hash.
    """
    first_community = F.xxhash64("item") if first_community is None else first_community
    link_count = links.count()
    members, items = materialize_all(
        *(
            links.groupBy(node_col).agg(F.count("*").alias("links"))
            for node_col in links.columns
        )
    )
    unassigned = F.lit(None).cast("long")
    members = members.withColumns({"community": unassigned, "before": unassigned})
    items = items.withColumns({"community": first_community, "before": unassigned})
    member_state, item_state = (
        nodes.withColumns({"links_inside": F.lit(0), "home": F.col("community")})
        for nodes in (members, items)
    )
    while True:
        member_state = materialize(
            _update_assignments(links, member_state, items, link_count)
        )
        members = _get_assignments(member_state)
        item_state = materialize(
            _update_assignments(links, item_state, members, link_count)
        )
        items = _get_assignments(item_state)
        moved_count = items.filter("moved").count()
        log.info("%d items moved to another community", moved_count)
        if not moved_count:
            return members.drop("before"), items.drop("before")


def _get_assignments(state: DataFrame) -> DataFrame:
    """Return each node with its current ``community`` and its previous one (``before``)."""
    assignments = state.filter(F.col("community") == F.col("home")).drop("home")
    return assignments.withColumn(
        "moved", ~F.col("community").eqNullSafe(F.col("before"))
    )


def _update_assignments(
    links: DataFrame, state: DataFrame, neighbors: DataFrame, link_count: int
) -> DataFrame:
    """Apply the moves of ``neighbors`` to each node's link counts, and set ``home`` to its best community."""
    node_col = state.columns[0]
    neighbor_col = neighbors.columns[0]
    is_unchanged = F.col("community").eqNullSafe(F.col("before"))
    if (
        neighbors.filter(~is_unchanged)
        .agg(F.sum("links") > _RECOUNT_FRACTION * link_count)
        .first()[0]
    ):
        neighbors = neighbors.withColumn("before", F.lit(None).cast("long"))
        state = state.filter(F.col("community").eqNullSafe(F.col("home"))).withColumn(
            "links_inside", F.lit(0)
        )
    volumes, moves = materialize_all(
        neighbors.groupBy("community").agg(F.sum("links").alias("volume")),
        neighbors.filter(~is_unchanged).select(neighbor_col, "community", "before"),
    )
    move_deltas = F.stack(F.lit(2), "community", F.lit(1), "before", F.lit(-1)).alias(
        "community", "change"
    )
    deltas = (
        join_dimension(links.dropna(), moves, neighbor_col, node_col)
        .select(node_col, move_deltas)
        .dropna()
    )
    deltas = deltas.groupBy(node_col, "community").agg(
        F.sum("change").alias("links_inside")
    )
    combined = state.drop("before").unionByName(deltas, allowMissingColumns=True)
    combined = join_dimension(
        combined, volumes, "community", spread_by=node_col, how="left"
    ).repartition(node_col)
    updated_counts = combined.groupBy(node_col, "community", "volume").agg(
        F.sum("links_inside").alias("links_inside"),
        F.max("links").alias("links"),
        F.max("home").alias("before"),
    )
    node_window = Window.partitionBy(node_col)
    candidates = updated_counts.withColumns(
        {name: F.max(name).over(node_window) for name in ("links", "before")}
    )
    # Scale the modularity score to an integer so that rounding can neither create nor break a tie.
    internal_degree, degree = (
        F.col(name).cast("decimal(18)") for name in ("links_inside", "links")
    )
    modularity_score = internal_degree * link_count - degree * F.col("volume")
    best_community = (
        F.max(F.struct(modularity_score, is_unchanged, "community"))
        .over(node_window)["community"]
        .alias("home")
    )
    return candidates.filter("links_inside > 0").select(
        node_col, "community", "links", "links_inside", "before", best_community
    )
