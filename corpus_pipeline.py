"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a session, the previous stage's output and the corpus folder. Its result is materialized as
Parquet in shared scratch storage, so losing an executor recomputes at most one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from playstats.llm.decontamination import drop_contaminated
from playstats.llm.jaccard_join import drop_near_duplicates
from playstats.llm.mixing import count_words, mix_sources
from playstats.llm.quality import text_statistics
from playstats.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    assign_curriculum_schedules,
    train_quality_classifier,
    read_corpus,
)
from playstats.llm.rows import limit_batch_bytes, packed, unpack_rows
from playstats.llm.sharding import assign_shards
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize, temporary_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus folder's labelled documents.

    Null text is scored as an empty string. If there are no labelled documents, all documents are kept.
    """
    labels = read_corpus(spark, sf_dir, "labels")
    labelled_docs = limit_batch_bytes(
        prefilter_by_keys(read_corpus(spark, sf_dir), labels, ["doc_id"])
    )
    model = train_quality_classifier(
        labelled_docs.select("doc_id", text_statistics("text").alias("statistics")),
        labels,
    )
    return limit_batch_bytes(docs).filter(
        model.score(text_statistics("text")) >= QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with a null text or id are not grouped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a whole benchmark item or any of its word 10-grams. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum. Documents without words are dropped."""
    inputs = packed(
        docs, doc_id=docs["doc_id"], source=docs["source"], words=count_words("text")
    )
    return unpack_rows(
        mix_sources(inputs, assign_curriculum_schedules(docs), inputs["words"]).filter(
            "uses > 0"
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row. Each shard preserves the overall source distribution."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_by_curriculum),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_folder:
        docs = read_corpus(spark, sf_dir)
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_folder)
        return materialize(final_stage(spark, docs, sf_dir))
