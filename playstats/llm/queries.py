"""Named queries that run each corpus operator on the full tables of a corpus folder.

A corpus folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.decontamination import find_contamination
from playstats.llm.embedding_dedup import link_embeddings
from playstats.llm.jaccard_join import link_documents
from playstats.llm.licenses import BASE_PHRASES, distinct_notice_labels, scan_licenses
from playstats.llm.mixing import count_words, mix_sources
from playstats.llm.passages import remove_repeated_passages
from playstats.llm.quality import QualityModel, fit_quality_model, text_statistics
from playstats.llm.rows import total_span_length
from playstats.llm.sharding import assign_shards
from playstats.llm.token_files import read_token_files, write_token_files
from playstats.llm.url_filters import RULE_SCHEMA, filter_urls
from playstats.operators.frames import summary_frame
from playstats.operators.numbering import number_rows
from playstats.scratch import materialize, scratch_folder
from playstats.sources.dataset import table_path

# Minimum score for a document to be classified as good.
QUALITY_THRESHOLD = 0.3

# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are 1, 2 and 3: the
# lowest weight decreases over training while the highest increases.
CURRICULUM = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5]]

# Allow/block rules for sites and paths, and a host keyword blocklist that applies when no site rule matches.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

SHARDS = 24

# The tokenizer vocabulary and end-of-document token id for token files.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read one table from a corpus folder."""
    return spark.read.parquet(table_path(folder, table_name))


def is_held_out(id_column: str) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def train_quality_classifier(
    features_df: DataFrame, labels_df: DataFrame
) -> QualityModel:
    """Fit the classifier on the ``statistics`` column of all labelled documents outside the holdout set."""
    train_labels_df = (
        labels_df.filter(~is_held_out("doc_id")).select("doc_id", "quality").distinct()
    )
    return fit_quality_model(features_df.join(train_labels_df, "doc_id"))


def assign_curriculum_schedules(docs: DataFrame) -> DataFrame:
    """Assign the ``CURRICULUM`` schedules to sources round-robin, in code point order with nulls last."""
    sources_df = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    return sources_df.select(
        "source",
        F.get(F.lit(CURRICULUM), F.col("turn") % len(CURRICULUM)).alias("schedule"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a model trained without the holdout set."""
    features_df = materialize(
        read_corpus(spark, folder).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )
    model = train_quality_classifier(features_df, read_corpus(spark, folder, "labels"))
    scored_df = features_df.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: the words covered and the items matched."""
    contamination_df = find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first use."""
    sizes_df = materialize(
        read_corpus(spark, folder).select(
            "doc_id", "source", count_words("text").alias("words")
        )
    )
    stream_df = mix_sources(
        sizes_df, assign_curriculum_schedules(sizes_df), F.col("words")
    )
    sampled_words = (F.col("size") * F.col("uses")).alias("taken")
    return stream_df.filter("epoch = 0 OR uses = 0").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        F.col("position").alias("first_position"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence notices, with a ``score`` for how restrictive they are."""
    scanned_df = scan_licenses(read_corpus(spark, folder))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(distinct_notice_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict, its site ``rule``, and the matching site or keyword ``pattern``."""
    site_rules = [(pattern, verdict, 1) for pattern, verdict in SITE_RULES.items()]
    keyword_rules = [(f"*^{word}^*", "block", 0) for word in BLOCKED_HOST_WORDS]
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    result = filter_urls(
        pages, summary_frame(spark, site_rules + keyword_rules, RULE_SCHEMA)
    )
    site_rule = F.when(F.col("rule").isin(*SITE_RULES), F.col("rule"))
    return result.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        F.col("rule").alias("pattern"),
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards with equal row counts, stratified by source."""
    text = F.coalesce("text", F.lit(""))
    checksums_df = read_corpus(spark, folder).select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    # With equal row counts, adding a shard changes every existing shard, so grown_shard is always null.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(materialize(checksums_df), SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= 0.93, and assign each to a connected component."""
    linked_df = link_embeddings(
        read_corpus(spark, folder, "embeddings"), threshold=0.93, within="label"
    )
    return linked_df.withColumnRenamed("class_id", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link documents that share 80% of their five-word shingles, and assign each to a near-duplicate cluster."""
    return link_documents(read_corpus(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing passages of 50 bytes or more that occur in an earlier document."""
    return remove_repeated_passages(
        read_corpus(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("kept_bytes") + total_span_length("spans")).alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents as compressed token files, then read them back and summarise their contents.

    ``tokenizer_folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = scratch_folder(spark, "tokens").path
    write_token_files(
        read_corpus(spark, folder), output_path, tokenizer_path, END_ID, by_word=True
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
