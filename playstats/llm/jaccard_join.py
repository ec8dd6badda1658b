"""A self-join of documents on the Jaccard similarity of their word n-grams, using a MinHash LSH forest.

Each tree assigns a document an eight-digit label, and two documents match on a digit with probability roughly equal
to their similarity. Sorted labels form a prefix trie (Bawa, Condie and Ganesan, "LSH Forest", 2005). Adjacent trie
entries are used to estimate the similarity distribution of the corpus's near-duplicates. The prefix is then shortened
until such pairs collide in at least one tree with the target recall. Documents sharing a prefix are compared exactly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.batches import (
    combined_hash,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    split_words,
    text_slices,
)
from playstats.llm.linking import (
    Verifier,
    assign_duplicate_classes,
    deduplicate_nodes,
    shared_buckets,
    verified_links,
)
from playstats.llm.rows import (
    fingerprint,
    limit_batch_bytes,
    join_distinct,
    packed,
    unpack_rows,
)
from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, transient

# A label is a 64-bit integer with one byte per digit.
LABEL_DIGITS = 8
# For block sizing, each text has a base weight of 1, plus 1 per this many bytes.
_BYTES_PER_WEIGHT = 8192
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for linking documents whose sets of ``shingle_words``-word shingles reach ``threshold`` similarity.

    ``recall`` is the expected fraction of true links found. ``block_size`` only affects how work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    block_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1] and recall in (0, 1), and a shingle needs a word"
            )
        if self.chance_to_meet(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees are too few for this threshold and recall"
            )

    def chance_to_meet(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that a pair shares a prefix of ``depth`` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, histogram: dict[float, int]) -> int:
        """Return the longest prefix length that meets the target recall for the given similarity histogram."""
        similarities, counts = np.array(list(histogram.items())).T
        depth = LABEL_DIGITS
        while (
            np.average(self.chance_to_meet(similarities, depth), weights=counts)
            < self.recall
        ):
            depth -= 1
        return depth


def link_documents(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``class_id`` (the minimum id in its connected component) and ``kept`` flag.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Pairs below the
    threshold are never linked. Each class keeps the row whose id is the ``class_id``.

    A text shorter than the shingle size forms a single shingle. A text without words links only to identical texts,
    and a row with a null text or id is never linked. Duplicate rows link to each other and get identical results.
    Other columns are ignored.
    """
    classes = _find_duplicate_classes(
        _pack_with_fingerprint(docs, id_column, text_column),
        forest,
        core=(1 + forest.threshold) / 2,
    )
    return classes.select(F.col("id").alias(id_column), "n_links", "class_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``link_documents`` keeps, deduplicated on id and text."""
    keyed = _pack_with_fingerprint(docs, id_column, text_column)
    key = F.struct("id", "fingerprint").alias("key")
    duplicates = (
        _find_duplicate_classes(keyed, forest, core=forest.threshold)
        .filter("NOT kept")
        .select(key, "kept")
    )
    return unpack_rows(
        join_distinct(keyed.select("row", key), duplicates, "left").filter(
            "kept IS NULL"
        )
    )


def _pack_with_fingerprint(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return packed(
        docs,
        id=F.col(id_column),
        fingerprint=fingerprint(text_column),
        content=F.col(text_column),
    )


@transient
def _find_duplicate_classes(
    keyed: DataFrame, forest: LSHForestConfig, core: float
) -> DataFrame:
    """Assign each row a duplicate class. Setting ``core`` to the threshold saves comparisons but overcounts links."""
    weight = (1 + F.octet_length("content") / _BYTES_PER_WEIGHT).alias("weight")
    labels = _minhash_labels("content", forest).alias("labels")
    signatures = materialize(
        limit_batch_bytes(keyed).select("id", "fingerprint", weight, labels)
    )
    nodes = deduplicate_nodes(signatures.dropna(subset="weight"))

    entries = nodes.select("node", F.posexplode("labels").alias("tree", "label"))
    leaves = materialize(_build_trie_leaves(entries, forest))
    histogram = _neighbour_similarities(leaves, nodes, forest)
    # Add a pseudocount at the threshold so that a few highly similar pairs cannot determine the depth on their own.
    histogram[forest.threshold] = histogram.get(forest.threshold, 0) + 1
    bucket = _label_prefix_hash(forest.depth_for(histogram)).alias("bucket")
    buckets = shared_buckets(
        leaves.select(bucket, F.explode(F.array("first", "last")).alias("node"))
    )

    verifier = Verifier(
        partial(_jaccard_similarities, forest=forest),
        forest.threshold,
        core,
        forest.block_size,
    )
    links = verified_links(
        entries.select(bucket, "node"), buckets, nodes, keyed.drop("row"), verifier
    )
    return assign_duplicate_classes(signatures, nodes, links)


def _label_prefix_hash(depth: int) -> Column:
    return F.xxhash64("tree", F.shiftrightunsigned("label", 8 * (LABEL_DIGITS - depth)))


def _build_trie_leaves(entries: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return one leaf per ``tree`` and ``label``, with its ``first`` and ``last`` node and the ``previous`` node.

    Identical labels are aggregated before sorting, so a large group of near-duplicates does not cause skew. Tries are
    partitioned by the shortest prefix a pair at the threshold can need, and single-node partitions are dropped.
    """
    leaves = entries.groupBy("tree", "label").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    subtrees = leaves.withColumn(
        "subtree", _label_prefix_hash(forest.depth_for({forest.threshold: 1}))
    )
    window = Window.partitionBy("subtree").orderBy("label")
    with_neighbours = subtrees.withColumns(
        {"previous": F.lag("last").over(window), "next": F.lead("first").over(window)}
    )
    return with_neighbours.filter(
        "first < last OR previous IS NOT NULL OR next IS NOT NULL"
    ).drop("subtree", "next")


def _neighbour_similarities(
    leaves: DataFrame, nodes: DataFrame, forest: LSHForestConfig
) -> dict[float, int]:
    """Return a histogram of estimated similarities, at or above the threshold, between adjacent trie entries."""
    neighbours = leaves.select("first", F.explode(F.array("previous", "last"))).toDF(
        "node", "other"
    )
    pairs = materialize(neighbours.filter("node != other").distinct())
    labels = nodes.select("node", "labels")
    with_other_labels = join_dimension(
        pairs, labels.toDF("other", "other_labels"), "other", "node"
    )
    label_xors = F.zip_with(
        "labels", "other_labels", lambda left, right: left.bitwiseXOR(right)
    )

    def count_matching_digits(xor: Column) -> Column:
        return sum(
            (F.shiftright(xor, 8 * digit).bitwiseAND(255) == 0).cast("int")
            for digit in range(LABEL_DIGITS)
        )

    n_matches = F.aggregate(
        label_xors, F.lit(0), lambda acc, xor: acc + count_matching_digits(xor)
    )
    histogram = (
        with_other_labels.join(labels, "node")
        .groupBy(n_matches / (LABEL_DIGITS * forest.trees))
        .count()
    )
    return {
        similarity: count
        for similarity, count in histogram.collect()
        if similarity >= forest.threshold
    }


def _shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return word codes (short texts padded with -1), shingle offsets, shingle counts per text, and the vocabulary."""
    codes, vocabulary, word_counts = split_words(texts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    offsets = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.full(offsets[-1], -1, np.int32)
    padded[concat_ranges(offsets[:-1], word_counts)] = codes
    return (
        padded,
        concat_ranges(offsets[:-1], shingle_counts),
        shingle_counts,
        vocabulary,
    )


def _minhash_labels(text_column: str, forest: LSHForestConfig) -> Column:
    """Compute a text's label per tree, or an empty array if it has no words. Each digit is one byte of a MinHash."""
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            0, 2**32, forest.trees * LABEL_DIGITS, np.uint32
        )
        | 1
    )

    def compute_chunk_labels(texts: pa.Array) -> pa.Array:
        codes, starts, counts, vocabulary = _shingles(texts, forest.shingle_words)
        vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, vocabulary_bytes), 0], np.uint64
        )[codes]
        hashes = combined_hash(
            sliding_window_view(word_hashes, forest.shingle_words).T
        )[starts]
        hashes, offsets = (hashes >> np.uint64(32)).astype(np.uint32), sizes_to_offsets(
            counts
        )[:-1][counts > 0]
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        digits = (combined_hash([minhashes.astype(np.uint64)]) >> np.uint64(56)).astype(
            np.uint8
        )
        return to_list_array(
            digits.ravel().view(">i8").astype(np.int64), forest.trees * (counts > 0)
        )

    @F.arrow_udf("array<long>")
    def compute_labels(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_labels(texts[rows]) for rows in text_slices(texts)]
        )

    return compute_labels(text_column)


def _jaccard_similarities(texts: pa.Array, forest: LSHForestConfig) -> np.ndarray:
    """Return pairwise Jaccard similarities. Shingles are matched exactly, and a matrix product counts the overlap."""
    codes, starts, counts, _ = _shingles(texts, forest.shingle_words)
    ngrams = sliding_window_view(codes, forest.shingle_words)[starts]
    shingles = pa.Array.from_buffers(
        pa.binary(ngrams[0].nbytes), len(starts), [None, pa.py_buffer(ngrams.ravel())]
    )
    postings = shingles.dictionary_encode().indices.to_numpy().astype(
        np.int64
    ) << 32 | np.repeat(range(len(texts)), counts)
    postings.sort()
    postings = postings[run_bounds(postings)[:-1]]
    doc_indices = postings & 0xFFFFFFFF
    doc_freqs = np.diff(run_bounds(postings >> 32))
    set_sizes = np.bincount(doc_indices, minlength=len(texts))

    # Only shingles that occur in more than one text need a column in the incidence matrix.
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = sizes_to_offsets(doc_freqs)
    batch_width = _CELLS_PER_BATCH // len(texts) + 1
    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, len(doc_freqs), batch_width):
        batch = doc_freqs[start : start + batch_width]
        incidence = np.zeros((len(texts), len(batch)), np.float32)
        incidence[
            doc_indices[bounds[start] : bounds[start + len(batch)]],
            np.repeat(np.arange(len(batch)), batch),
        ] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)
