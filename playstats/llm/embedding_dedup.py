"""Find near-duplicate embeddings: list-decode vectors to spherical-cap filters, join on them, and verify candidates."""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.batches import to_list_array
from playstats.llm.cap_filters import CapFilters, normalize_rows
from playstats.llm.linking import (
    Verifier,
    assign_duplicate_classes,
    deduplicate_nodes,
    shared_buckets,
    verified_links,
)
from playstats.llm.rows import fingerprint
from playstats.scratch import materialize, transient

_VECTORS_PER_BATCH = 1 << 10
_COMPONENTS_PER_BATCH = 1 << 20


@transient
def link_embeddings(
    rows: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.9999,
    block_size: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``class_id`` (the minimum id in its connected component) and ``kept`` flag.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and they have the same
    value in the ``within`` column. Pairs below the threshold are never linked. A pair exactly at the threshold is
    found with probability ``recall``, which rises with similarity. The row whose id equals ``class_id`` is kept.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty, all zeros, or has a
    null or non-finite component. Vectors of different dimensions are never linked. Duplicate rows link to each other
    and get identical results. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    scope = F.col(within) if within else F.lit(0)
    vector = F.col(vector_column).cast("array<double>")
    embeddings = rows.select(id_column, scope, vector).toDF("id", "scope", "vector")
    keyed = embeddings.withColumn(
        "fingerprint",
        fingerprint(F.isnull("scope"), "scope", F.size("vector"), "vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_rows = keyed.filter(
        F.isnotnull("scope")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    content = F.struct(
        F.xxhash64("scope", F.size("vector")).alias("space"), "vector"
    ).alias("content")

    nodes = deduplicate_nodes(
        valid_rows.select("id", "fingerprint", content)
    ).withColumn("weight", F.lit(1))
    filters_for = partial(
        CapFilters,
        population=nodes.count(),
        threshold=threshold,
        recall=recall,
        seed=seed,
    )
    decode = partial(_decode, filters_for=filters_for)
    decoded = nodes.select("node", "content.*").mapInArrow(
        decode, "node long, space long, filters array<long>"
    )
    node_filters = materialize(decoded).withColumn("filter", F.explode("filters"))
    members = node_filters.select(F.xxhash64("space", "filter").alias("bucket"), "node")
    # Cosine of half the threshold angle, plus a tolerance for rounding error.
    verifier = Verifier(
        _cosine_similarities,
        threshold,
        math.sqrt((1 + threshold) / 2) + 1e-9,
        block_size,
    )
    contents = nodes.select("id", "fingerprint", "content")
    links = verified_links(members, shared_buckets(members), nodes, contents, verifier)
    return assign_duplicate_classes(keyed, nodes, links).select(
        F.col("id").alias(id_column), "n_links", "class_id", "kept"
    )


def _unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _decode(
    batches: Iterator[pa.RecordBatch], filters_for: partial[CapFilters]
) -> Iterator[pa.RecordBatch]:
    filters_for = cache(filters_for)
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths).tolist():
            same_length = batch.filter(lengths == length)
            chunk_size = min(
                _VECTORS_PER_BATCH, math.ceil(_COMPONENTS_PER_BATCH / length)
            )
            for chunk in (
                same_length.slice(start, chunk_size)
                for start in range(0, len(same_length), chunk_size)
            ):
                passed_filters = filters_for(length).passed(
                    _unit_matrix(chunk["vector"])
                )
                yield chunk.drop_columns("vector").append_column(
                    "filters", to_list_array(*passed_filters)
                )


def _cosine_similarities(contents: pa.StructArray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with 0 for vectors in different spaces."""
    spaces, vectors = contents.flatten()
    spaces = spaces.to_numpy()
    similarities = np.zeros((len(spaces), len(spaces)))
    for space in np.unique(spaces):
        rows = np.flatnonzero(spaces == space)
        unit_vectors = _unit_matrix(vectors.take(rows))
        similarities[np.ix_(rows, rows)] = unit_vectors @ unit_vectors.T
    return similarities
