"""Weighted PageRank.

Teleportation and the score of dangling nodes are both distributed uniformly over all nodes. After any number of
iterations, the scores are therefore a weighted sum of step vectors: the uniform initial distribution propagated
0, 1, 2, ... steps along the edges only. A step vector needs no global aggregation, so several are computed in one
job that shuffles the edges once. Their weights are derived afterwards from the total mass of each vector.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension, salt_bucket_count
from playstats.scratch import materialize, transient

_ITERATIONS_PER_JOB = 5


@transient
def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of iterations from a uniform distribution. Scores sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. A dangling node (one without
    outgoing edges) distributes its score uniformly over all nodes. Edges of high-degree nodes are salted.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    endpoints = (
        edges.select("source", "weight")
        .union(edges.select("target", F.lit(None)))
        .toDF("node", "weight")
    )
    num_salts = salt_bucket_count(
        edges, F.count("weight") / max(edges.count(), 1)
    ).alias("pieces")
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"), num_salts)
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    edge_weights = materialize(_compute_edge_weights(edges, nodes, damping))

    batches = [
        nodes.select(
            "id",
            "pieces",
            F.lit(1 / max(nodes.count(), 1)).alias("score"),
            F.lit(0).alias("steps"),
        )
    ]
    for start_step in range(0, iterations, _ITERATIONS_PER_JOB):
        step_vectors = [batches[-1].filter(F.col("steps") == start_step)]
        for step in range(
            start_step + 1, min(start_step + _ITERATIONS_PER_JOB, iterations) + 1
        ):
            step_vectors.append(
                _propagate_scores(step_vectors[-1], edge_weights).withColumn(
                    "steps", F.lit(step)
                )
            )
        batches.append(materialize(union_all(step_vectors[1:])))

    step_vectors = union_all(batches)
    weights = _compute_step_weights(
        dict(step_vectors.groupBy("steps").agg(F.sum("score")).collect()), iterations
    )
    scores = step_vectors.groupBy("id").agg(
        F.sum(F.col("score") * F.get(F.lit(weights), "steps")).alias("score")
    )
    return nodes.join(scores, "id").select("node", "score")


def _compute_edge_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped, normalized weight as ``share``.

    Rows also hold the source's ``id`` and salt (``piece``), and the target's ID (``to``) and salt bucket count
    (``to_pieces``).
    """
    out_edges = join_dimension(
        edges, nodes.withColumnRenamed("node", "source"), "source", spread_by="target"
    ).select(
        "id",
        F.pmod(F.xxhash64("target"), F.col("pieces")).alias("piece"),
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    targets = nodes.select("node", "id", "pieces").toDF("target", "to", "to_pieces")
    return join_dimension(out_edges, targets, "target", spread_by="id").drop("target")


def _propagate_scores(scores: DataFrame, edge_weights: DataFrame) -> DataFrame:
    all_salts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("pieces") - 1, F.lit(0)))
    ).alias("piece")
    contribs = edge_weights.join(
        scores.select("id", "score", all_salts).hint("merge"), ["id", "piece"]
    )
    return (
        contribs.groupBy("to", "to_pieces")
        .agg(F.sum(F.col("share") * F.col("score")))
        .toDF("id", "pieces", "score")
    )


def _compute_step_weights(masses: dict[int, float], iterations: int) -> list[float]:
    """Return the weight of each step vector, indexed by step.

    Each iteration shifts all weights by one step and assigns the lost probability mass to step 0.
    """
    weights = [1.0]
    for _ in range(iterations):
        weights.insert(
            0,
            1.0
            - sum(
                weight * masses.get(step, 0)
                for step, weight in enumerate(weights, start=1)
            ),
        )
    return weights
