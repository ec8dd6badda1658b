"""Turn candidate buckets into verified links and duplicate classes without materializing a row per pair.

Exact duplicates collapse into one node. Nodes that share buckets are grouped under a pivot (the ``home`` column), and
large groups are split into blocks of bounded size. Each node is replicated to the blocks of every group in which it
has a candidate, and each pair of blocks is compared as one similarity matrix, called a tile. Any two nodes are
compared in at most one tile, so links can be counted locally. A tile emits only each node's link count and one edge
per node to preserve connectivity.

The tiles of a large group are distributed across the cluster, and none are needed within its core: the nodes within
half the link distance of the pivot, which are all linked to each other by the triangle inequality. When only the
classes are needed, the core widens to all nodes linked to the pivot, since the pivot connects them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.batches import iter_sorted_groups
from playstats.operators.components import connected_components
from playstats.operators.joins import join_dimension
from playstats.operators.keys import flag_present, prefilter_by_keys
from playstats.scratch import materialize, materialize_all, transient

_TILES_PER_BATCH = 500


@dataclass(frozen=True)
class Verifier:
    """Verifies candidate pairs by computing their exact similarity.

    Attributes:
        similarities: Maps the contents of n nodes to their n-by-n similarity matrix.
        threshold: The minimum similarity for two nodes to be linked.
        core: Nodes whose similarity to their pivot exceeds this are assumed linked to each other. Classes are exact if
            it is at least the threshold, and link counts if it is at least the similarity at half the link distance.
        block_size: The approximate total node weight per block.
    """

    similarities: Callable[[pa.Array], np.ndarray]
    threshold: float
    core: float
    block_size: int

    def find_cores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``node`` and ``home`` of each core member. The first row of every block must be its pivot."""
        for block in iter_sorted_groups(batches, "home", "piece"):
            yield block.select(["node", "home"]).filter(
                self.similarities(block["content"])[0] > self.core
            )

    def compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each tile, yield every linked ``node`` with its ``n_links`` and the ``root`` of its local component."""
        results = (
            self._compare(tile)
            for tile in iter_sorted_groups(batches, "low", "high")
            if len(tile) > 1
        )
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["node", "n_links", "root"]
            )

    def _compare(self, tile: pa.RecordBatch) -> np.ndarray:
        nodes, copies, blocks, low, high = (
            tile[n].to_numpy() for n in ("node", "copies", "block", "low", "high")
        )
        sides = nodes if low[0] == high[0] else blocks
        adjacency = (self.similarities(tile["content"]) >= self.threshold) & (
            sides[:, None] != sides
        )
        roots = np.arange(len(nodes), dtype=np.int32)
        while (
            (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = min_roots[min_roots]
        return np.stack([nodes, adjacency @ copies, nodes[roots]])[
            :, adjacency.any(axis=1)
        ]


def deduplicate_nodes(df: DataFrame) -> DataFrame:
    """Return one numbered ``node`` per ``fingerprint``, with its minimum ``id`` and its row count as ``copies``.

    All other columns must be identical across duplicates. Rows with a null id are dropped.
    """
    other_columns = (
        F.any_value(name).alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    )
    groups = df.dropna(subset="id").groupBy("fingerprint")
    nodes = groups.agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *other_columns
    )
    return materialize(nodes.withColumn("node", F.monotonically_increasing_id()))


def shared_buckets(members: DataFrame) -> DataFrame:
    """Given rows of ``bucket`` and ``node``, return each multi-node bucket with its minimum node as ``anchor``."""
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    return materialize(bounds.filter("anchor < last").drop("last"))


@transient
def verified_links(
    members: DataFrame,
    buckets: DataFrame,
    nodes: DataFrame,
    contents: DataFrame,
    verifier: Verifier,
) -> DataFrame:
    """Compare all nodes that share a bucket. Return rows of ``node``, partial ``n_links`` and a connected ``root``.

    Args:
        members: Rows of ``bucket`` and ``node``.
        buckets: The result of ``shared_buckets`` for ``members``.
        nodes: The result of ``deduplicate_nodes`` with a ``weight`` column. A link counts once per copy of a node.
        contents: The ``id``, ``fingerprint`` and ``content`` of all rows.
        verifier: The exact similarity check applied to candidates.
    """
    memberships = materialize(_join_bucket_members(buckets, members))
    min_anchors = memberships.groupBy("node").agg(F.min("anchor").alias("anchor"))
    join_keys = ["id", "fingerprint"]
    candidates = materialize(
        min_anchors.join(nodes.select("node", *join_keys, "copies", "weight"), "node")
    )
    candidate_contents = (
        prefilter_by_keys(contents, candidates, join_keys)
        .dropDuplicates(join_keys)
        .join(candidates, join_keys)
        .select("node", "content")
    )
    contents, with_pivots = materialize_all(
        candidate_contents, _assign_pivots(candidates)
    )

    node_blocks = _assign_blocks(
        with_pivots.withColumn("in_core", F.lit(False)), verifier
    )
    large_groups = node_blocks.filter("pieces > 1")
    if large_groups.isEmpty():
        return _count_tile_links(node_blocks, memberships, contents, verifier)
    with_core_flag = flag_present(
        with_pivots,
        _find_core_members(large_groups, contents, verifier),
        ["node", "home"],
        "in_core",
    )
    node_blocks = _assign_blocks(materialize(with_core_flag), verifier)
    return _count_tile_links(node_blocks, memberships, contents, verifier).union(
        _count_core_links(node_blocks.filter("in_core"))
    )


def assign_duplicate_classes(
    df: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint``, ``n_links``, ``class_id`` (its component's minimum id) and ``kept``."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("degree"))
    components = degrees.join(
        connected_components(links.select("node", "root")), "node"
    )
    linked = nodes.join(components, "node", "left").select(
        F.struct("id", "fingerprint").alias("member"),
        (F.zeroifnull("degree") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    representatives = materialize(
        linked.groupBy("component").agg(F.min("member").alias("leader"))
    )
    class_lookup = join_dimension(
        linked, representatives, "component", "member"
    ).select("member.fingerprint", "n_links", "leader")
    joined = join_dimension(
        df.select("id", "fingerprint"),
        materialize(class_lookup),
        "fingerprint",
        "id",
        "left",
    )
    row_key = F.struct("id", "fingerprint")
    representative = F.coalesce(F.when(F.isnotnull("id"), F.col("leader")), row_key)
    n_links = F.zeroifnull(F.when(F.isnotnull("id"), F.col("n_links")))
    result_columns = {
        "n_links": n_links,
        "class_id": representative["id"],
        "kept": representative == row_key,
    }
    return joined.withColumns(result_columns).select(
        "id", "fingerprint", *result_columns
    )


def _join_bucket_members(buckets: DataFrame, members: DataFrame) -> DataFrame:
    return join_dimension(
        prefilter_by_keys(members, buckets, ["bucket"]),
        buckets,
        "bucket",
        spread_by="node",
        like=members,
    )


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Set each node's pivot (``home``) to its anchor's anchor, where an anchor is a node's minimum candidate."""
    parents = (
        candidates.filter("anchor < node")
        .select("node", "anchor")
        .toDF("anchor", "home")
    )
    anchor_pivots = materialize(
        parents.join(candidates.select("anchor").distinct(), "anchor")
    )
    joined = join_dimension(candidates, anchor_pivots, "anchor", "node", "left")
    return joined.select(
        "node", "copies", "weight", F.coalesce("home", "anchor").alias("home")
    )


def _assign_blocks(nodes: DataFrame, verifier: Verifier) -> DataFrame:
    """Hash-partition each ``group`` (a pivot's core or non-core nodes) into ``pieces`` blocks, indexed by ``piece``."""
    grouped = nodes.withColumn("group", F.struct("home", "in_core"))
    block_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum("weight") / verifier.block_size).alias("pieces")
    )
    with_counts = join_dimension(
        grouped, materialize(block_counts.filter("pieces > 1")), "group", "node", "left"
    ).fillna(1, "pieces")
    return with_counts.withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")))


def _find_core_members(
    large_groups: DataFrame, contents: DataFrame, verifier: Verifier
) -> DataFrame:
    """Compare each block with its pivot and return the ``node`` and ``home`` of the core members."""
    pivots = (
        large_groups.groupBy("home")
        .agg(F.max("pieces").alias("pieces"))
        .withColumn("node", F.col("home"))
    )
    replicated_pivots = pivots.join(contents, "node").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    columns = ("home", "piece", "node", "content")
    blocks = (
        large_groups.join(contents, "node")
        .select(*columns)
        .union(replicated_pivots.select(*columns))
    )
    sorted_blocks = blocks.repartition("home", "piece").sortWithinPartitions(
        "home", "piece", "node"
    )
    return sorted_blocks.mapInArrow(
        verifier.find_cores, "node long, home long"
    ).distinct()


def _count_core_links(core_nodes: DataFrame) -> DataFrame:
    totals = materialize(core_nodes.groupBy("home").agg(F.sum("copies").alias("total")))
    return join_dimension(core_nodes, totals, "home", "node").select(
        "node", F.col("total") - F.col("copies"), "home"
    )


def _count_tile_links(
    node_blocks: DataFrame,
    memberships: DataFrame,
    contents: DataFrame,
    verifier: Verifier,
) -> DataFrame:
    own_group = F.struct("group", "pieces")
    by_bucket = memberships.join(
        node_blocks.select("node", own_group.alias("host")), "node"
    ).groupBy("bucket")
    cross_group_buckets = materialize(
        by_bucket.agg(F.collect_set("host").alias("hosts")).filter(F.size("hosts") > 1)
    )
    target_groups = F.array_distinct(F.flatten(F.collect_list("hosts"))).alias("hosts")
    targets_by_node = (
        _join_bucket_members(cross_group_buckets, memberships)
        .groupBy("node")
        .agg(target_groups)
    )

    with_targets = node_blocks.join(contents, "node").join(
        targets_by_node, "node", "left"
    )
    exploded = with_targets.withColumn(
        "host", F.explode(F.coalesce("hosts", F.array(own_group)))
    )
    target_block_index = F.explode(F.sequence(F.lit(0), F.col("host.pieces") - 1))
    replicated = exploded.filter("NOT in_core OR host.group != group").withColumn(
        "host_piece", target_block_index
    )
    block = F.xxhash64("group", "piece")
    target_block = F.xxhash64("host.group", "host_piece")
    tile_columns = {
        "block": block,
        "low": F.least(block, target_block),
        "high": F.greatest(block, target_block),
    }
    tiles = replicated.withColumns(tile_columns).select(
        "node", "copies", "content", *tile_columns
    )
    sorted_tiles = tiles.repartition("low", "high").sortWithinPartitions(
        "low", "high", "node"
    )
    return sorted_tiles.mapInArrow(
        verifier.compare_tiles, "node long, n_links long, root long"
    )
