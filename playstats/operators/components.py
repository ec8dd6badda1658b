"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbor with the lowest random priority and drops the resulting
self-loops. The graph shrinks by a constant factor on average, so even a chain takes a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Before each iteration,
every task contracts the components of its local edges, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, transient
from playstats.session import with_settings


@transient
def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return every ``node`` that is linked to another, with its ``component``: the smallest node connected to it.

    ``edges`` has two node columns. Direction, duplicates and self-loops are ignored. As the graph shrinks, it is
    coalesced into fewer partitions of about ``edges_per_task`` edges, so the last edges need no extra iterations.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    merges = []
    while edge_count := edges.count():
        batched = with_settings(
            edges, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_task)}
        )
        coalesced = batched.coalesce(math.ceil(edge_count / edges_per_task))
        merges.append(materialize(_find_merge_targets(coalesced, seed=len(merges))))
        edges = materialize(_contract_edges(edges, merges[-1]))
    roots = merges.pop() if merges else edges.toDF("node", "target")
    for targets in reversed(merges):
        with_roots = join_dimension(
            targets,
            roots.toDF("target", "root"),
            "target",
            spread_by="node",
            how="left",
        )
        roots = materialize(
            with_roots.select("node", F.coalesce("root", "target").alias("target"))
        )
    component_ids = materialize(
        roots.groupBy("target").agg(F.min("node").alias("component"))
    )
    return join_dimension(roots, component_ids, "target", spread_by="node").select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabeled = join_dimension(edges, targets.toDF("a", "new_a"), "a", spread_by="b")
    relabeled = join_dimension(
        relabeled, targets.toDF("b", "new_b"), "b", spread_by="a", like=edges
    )
    return _normalize_edges(relabeled.select("new_a", "new_b").toDF("a", "b"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-priority ``target`` reachable within a single batch of edges."""

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = pd.concat([batch["a"], batch["b"]], ignore_index=True)
            priorities = np.concatenate([batch["a_priority"], batch["b_priority"]])
            nodes = pd.Index(endpoints[np.argsort(priorities)].unique())
            a, b = np.split(nodes.get_indexer(endpoints), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"a": nodes, "b": nodes[root]})

    with_priorities = edges.withColumns(
        {"a_priority": hash_priority("a"), "b_priority": hash_priority("b")}
    )
    local_roots = with_priorities.mapInPandas(find_local_components, edges.schema)
    return local_roots.groupBy(F.col("a").alias("node")).agg(
        F.min_by("b", hash_priority("b")).alias("target")
    )
