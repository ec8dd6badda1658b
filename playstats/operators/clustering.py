"""K-means on sparse vectors stored as one row per entry, so the number of features is unbounded."""

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from playstats.operators.joins import find_hot_keys, join_dimension
from playstats.operators.numbering import number_rows
from playstats.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Centroids with up to this many values in total (32 MB) are broadcast. Larger ones stay in a DataFrame.
MAX_MEAN_VALUES = 2**22

# Approximate maximum number of vector entries per task. Larger inputs are split into more blocks.
_BLOCK_ENTRIES = 3_000_000

# The centroid matrix (one row per cluster) and the squared centroid norms, which are infinite for empty clusters.
Means = tuple[np.ndarray, np.ndarray]


def normalize_vectors(entries: DataFrame) -> DataFrame:
    """L2-normalize (point, feature, positive value) rows, returning ``point``, ``feature`` and ``value``."""
    entries = materialize(entries.toDF("point", "feature", "value"))
    norms = materialize(
        entries.groupBy("point").agg(F.sqrt(F.sum(F.pow("value", 2))).alias("length"))
    )
    with_norms = join_dimension(entries, norms, "point", spread_by="feature")
    return materialize(
        with_norms.select(
            "point", "feature", (F.col("value") / F.col("length")).alias("value")
        )
    )


def refine_clusters(
    vectors: DataFrame, start: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Run k-means until an iteration would reduce the total squared distance by a fraction of at most ``tolerance``.

    Args:
        vectors: The output of ``normalize_vectors``.
        start: The initial ``cluster`` ID for every ``point``, or for a subset such as one seed point per cluster.

    Returns:
        ``point``, ``cluster`` and the exact ``distance`` to that cluster's centroid.
    """
    members = materialize(start.select("point", "cluster"))
    frequent, rare = _split_hot_features(vectors)
    while sizes := dict(members.groupBy("cluster").count().collect()):
        distances = materialize(_distances(frequent, rare, members, sizes))
        unassigned_count, cost, best_cost = distances.agg(
            F.count_if(F.isnull("own")), F.sum("own"), F.sum("best.squared")
        ).first()
        if not unassigned_count and cost - best_cost <= tolerance * cost:
            return distances.select("point", "cluster", F.sqrt("own").alias("distance"))
        members = distances.select("point", "best.cluster")
    return members.withColumn("distance", F.lit(0.0))


def advance_clusters(
    vectors: DataFrame, start: DataFrame, tolerance: float
) -> DataFrame:
    """Warm-start ``refine_clusters`` using one join-free scan per iteration. Worthwhile if many iterations are needed.

    Both ``start`` and the result have a ``cluster`` for every ``point``. If the centroids are too large to
    broadcast, ``start`` is returned and all iterations are left to ``refine_clusters``.
    """
    start = materialize(start.select("point", "cluster"))
    clusters = sorted(
        row.cluster for row in start.select("cluster").distinct().collect()
    )
    features = materialize(vectors.select("feature").distinct())
    feature_count = features.count()
    if not 0 < feature_count * len(clusters) <= MAX_MEAN_VALUES:
        return start

    # A null feature sorts first. It contributes to a centroid's norm, but not to dot products.
    non_null_mask = (
        np.arange(feature_count) >= features.filter(F.isnull("feature")).count()
    )
    feature_indices = materialize(number_rows(features, ["feature"], "axis"))
    indexed = join_dimension(
        vectors, feature_indices, "feature", spread_by="point", how="left"
    ).repartition("point")
    vector_aggs = F.collect_list(F.zeroifnull("axis").cast("int")).alias(
        "axes"
    ), F.collect_list("value").alias("values")
    cluster_ids = F.lit(clusters)
    labels = start.select(
        "point", (F.array_position(cluster_ids, F.col("cluster")) - 1).alias("place")
    )
    points = materialize(
        indexed.groupBy("point").agg(*vector_aggs).join(labels.hint("merge"), "point")
    )

    sums, previous_means, means = (
        np.zeros((len(clusters), feature_count + 1)),
        None,
        None,
    )
    while True:
        deltas, cost, gain = _scan(points, previous_means, means, sums.shape)
        log.info("a step gains %g of a squared distance of %g", gain, cost)
        if means is not None and gain <= tolerance * cost:
            break
        sums += deltas
        centroids = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        previous_means, means = means, (
            centroids * non_null_mask,
            np.where(sums[:, -1] > 0, (centroids**2).sum(axis=1), np.inf),
        )
    if previous_means is None:
        return start

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "point": batch["point"],
                    "place": _squared_distances(batch, previous_means).argmin(axis=1),
                }
            )

    members = points.mapInArrow(assign_clusters, points.select("point", "place").schema)
    return members.select(
        "point", F.get(cluster_ids, F.col("place").cast("int")).alias("cluster")
    )


def _scan(
    points: DataFrame,
    previous_means: Means | None,
    means: Means | None,
    shape: tuple[int, int],
) -> tuple[np.ndarray, float, float]:
    """Reassign points from the nearest of ``previous_means`` (or their ``place`` if None) to the nearest of ``means``.

    If ``means`` is None, points are added to their initial cluster. Returns the deltas to each cluster's sums (the
    last column is the cluster size), the total squared distance before reassignment, and its reduction.
    """
    broadcast_means = points.sparkSession.sparkContext.broadcast(
        (previous_means, means)
    )

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, current = broadcast_means.value
        buffer = np.zeros(shape[0] * shape[1] + 2)
        sums = buffer[:-2].reshape(shape)
        for batch in batches:
            old_labels = (
                batch["place"].to_numpy()
                if previous is None
                else _squared_distances(batch, previous).argmin(axis=1)
            )
            if current is None:
                _update_cluster_sums(sums, batch, old_labels, 1)
                continue
            sq_distances = _squared_distances(batch, current)
            new_labels = sq_distances.argmin(axis=1)
            costs = sq_distances[np.arange(len(old_labels)), old_labels]
            buffer[-2:] += costs.sum(), (costs - sq_distances.min(axis=1)).sum()
            is_reassigned = new_labels != old_labels
            for labels, sign in ((new_labels, 1), (old_labels, -1)):
                _update_cluster_sums(
                    sums, batch.filter(is_reassigned), labels[is_reassigned], sign
                )
        nonzero_indices = np.flatnonzero(buffer)
        yield pa.record_batch(
            {"cell": nonzero_indices, "change": buffer[nonzero_indices]}
        )

    partial_deltas = points.drop("point").mapInArrow(
        compute_deltas, "cell long, change double"
    )
    deltas = (
        partial_deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    )
    broadcast_means.destroy()
    totals = np.zeros(shape[0] * shape[1] + 2)
    totals[deltas["cell"].to_numpy()] = deltas["change"].to_numpy()
    return totals[:-2].reshape(shape), *totals[-2:]


def _entries(points: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry count per point, and the flattened feature indices and values."""
    indices, values = points["axes"], points["values"]
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def _squared_distances(points: pa.RecordBatch, means: Means) -> np.ndarray:
    """Return the squared distance from each point to each centroid, rounded as in ``_distances``."""
    counts, indices, values = _entries(points)
    offsets = np.cumsum(counts) - counts
    products = np.column_stack(
        [np.add.reduceat(centroid[indices] * values, offsets) for centroid in means[0]]
    )
    return np.maximum(np.round(1 - 2 * products + means[1], 13), 0)


def _update_cluster_sums(
    sums: np.ndarray, points: pa.RecordBatch, labels: np.ndarray, sign: int
) -> None:
    counts, indices, values = _entries(points)
    np.add.at(sums, (np.repeat(labels, counts), indices), sign * values)
    np.add.at(sums[:, -1], labels, sign)


def _split_hot_features(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into those with a hot feature (too frequent for one task) and the rest.

    Entries with a null feature or with nested keys, which Arrow cannot look up, are treated as hot.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in vectors.schema)
    is_rare = F.isnull("_pieces") & F.isnotnull("feature") & F.lit(is_flat)
    flagged = vectors.join(find_hot_keys(vectors, "feature"), "feature", "left")
    return flagged.filter(~is_rare).drop("_pieces"), flagged.filter(is_rare).drop(
        "_pieces"
    )


def _distances(
    frequent: DataFrame, rare: DataFrame, members: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Return each point's squared distance to its assigned centroid (``own``) and its nearest cluster (``best``).

    For a unit vector p and a centroid m, |p - m|^2 = 1 - 2 dot(p, m) + dot(m, m), which needs only p's own features.
    """
    names = {cluster: f"mean_{cluster}" for cluster in sorted(sizes)}
    terms = _dot_products_by_join(frequent, members, sizes, names).union(
        _dot_products_by_block(rare, members, sizes, names)
    )
    sums = materialize(
        terms.groupBy("point").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in names.values())
        )
    )
    products = sums.filter(F.isnotnull("point"))
    sq_norms = sums.filter(F.isnull("point")).first()
    # Round so that floating-point summation order cannot decide a tie.
    sq_distances = (
        F.greatest(F.round(1 - 2 * F.col(name) + sq_norms[name], 13), F.lit(0.0))
        for name in names.values()
    )
    candidates = F.array(
        *(
            F.struct(s.alias("squared"), F.lit(k).alias("cluster"))
            for k, s in zip(names, sq_distances)
        )
    )
    cost = F.get(
        F.filter("options", lambda candidate: candidate["cluster"] == F.col("cluster")),
        0,
    )["squared"]
    with_candidates = products.select("point", candidates.alias("options")).join(
        members, "point", "left"
    )
    return with_candidates.select(
        "point", "cluster", cost.alias("own"), F.array_min("options").alias("best")
    )


def _dot_products_by_join(
    entries: DataFrame, members: DataFrame, sizes: dict[int, int], names: dict[int, str]
) -> DataFrame:
    """Return the dot(p, m) terms of ``entries``, one column per centroid. Null ``point`` rows hold dot(m, m) terms."""
    contributions = {
        name: F.when(F.col("cluster") == k, F.col("value")).otherwise(0)
        for k, name in names.items()
    }
    by_feature = join_dimension(entries, members, "point", spread_by="feature").groupBy(
        "feature"
    )
    means = materialize(
        by_feature.agg(
            *(
                (F.sum(contributions[name]) / sizes[k]).alias(name)
                for k, name in names.items()
            )
        )
    )
    with_means = join_dimension(
        entries, means, "feature", spread_by="point", how="left"
    )
    products = with_means.select(
        "point",
        *((F.col("value") * F.col(name)).alias(name) for name in names.values()),
    )
    return products.union(
        means.select(F.lit(None), *(F.pow(name, 2) for name in names.values()))
    )


def _dot_products_by_block(
    entries: DataFrame, members: DataFrame, sizes: dict[int, int], names: dict[int, str]
) -> DataFrame:
    """Like ``_dot_products_by_join``, but computed on blocks partitioned by feature.

    Centroids stay local to the task that computes them, and each point emits one row per block, not per feature.
    """

    def compute_dot_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        block = pa.Table.from_batches(batch_list)
        points = block["point"].unique()
        features = block["feature"].unique()
        point_indices = pc.index_in(block["point"], points).to_numpy().astype(np.intp)
        feature_indices = (
            pc.index_in(block["feature"], features).to_numpy().astype(np.intp)
        )
        values = block["value"].to_numpy()
        clusters = block["cluster"].to_numpy()
        products = {"point": pa.chunked_array([points, pa.nulls(1, points.type)])}
        for cluster, name in names.items():
            in_cluster = clusters == cluster
            mean = (
                np.bincount(
                    feature_indices[in_cluster], values[in_cluster], len(features)
                )
                / sizes[cluster]
            )
            products[name] = np.append(
                np.bincount(point_indices, values * mean[feature_indices], len(points)),
                (mean**2).sum(),
            )
        yield from pa.table(products).to_batches(10_000)

    block_count = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        entries.count() // _BLOCK_ENTRIES + 1,
    )
    with_clusters = join_dimension(
        entries, members, "point", spread_by="feature", how="left"
    )
    schema = entries.select(
        "point", *(F.col("value").alias(name) for name in names.values())
    ).schema.toNullable()
    return with_clusters.repartition(block_count, "feature").mapInArrow(
        compute_dot_products, schema
    )
