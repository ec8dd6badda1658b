"""Read and write token ids as grammar-compressed binary shards.

A token directory contains two Parquet tables. ``shards`` has one row per shard: its range partition (``part``), its
token ``offset`` in that partition, the ``doc_ids`` and ``doc_lengths`` of its documents (which never span shards),
and its ``grammar``. ``parts`` has the ``start`` and ``stop`` offsets of each partition in the global token stream.
It is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playstats.llm.batches import sizes_to_offsets, text_slices
from playstats.llm.encoders import Encoder, WordEncoder
from playstats.llm.grammar import Grammar, compress
from playstats.llm.rows import limit_batch_bytes, shuffle_partitions
from playstats.operators.frames import estimated_bytes
from playstats.operators.numbering import rows_before

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "grammar struct<terminals: int, rules: binary, lengths: binary, symbols: binary, marks: binary>"
)
_PART_SCHEMA = "part int, start long, stop long"

# Rows are about 1 MB each and readers buffer a whole row group, so Parquet must check sizes after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Each task rebuilds its cache of token ids per word, so avoid small partitions.
_INPUT_BYTES_PER_PART = 128 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append ``end_id``, and write to a new directory, ordered by integer document id.

    ``tokenizer_path`` is a local ``tokenizers`` file whose contents are shipped to the executors. No special tokens,
    padding or truncation are applied. Each shard covers about ``shard_bytes`` of text. ``by_word`` is several times
    faster because it encodes each distinct word once. It produces identical ids for tokenizers that discard
    whitespace and split punctuation from words, and raises ``ValueError`` for other tokenizers.

    Null text is treated as empty and produces only ``end_id``. Null document ids sort last. Duplicate rows are all
    written, and different texts with the same id are ordered deterministically. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not WordEncoder(tokenizer_json, end_id).suits_tokenizer():
        raise ValueError(
            f"{tokenizer_path} gives other ids word by word than for a whole text"
        )
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if by_word else Encoder)(tokenizer_json, end_id)
        position = {"part": TaskContext.get().partitionId(), "offset": 0}
        for shard in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], shard_bytes)
        ):
            ids, lengths = encoder.encode(shard["text"])
            metadata = {
                "n_tokens": len(ids),
                "doc_ids": shard["id"].to_pylist(),
                "doc_lengths": lengths,
            }
            grammar = compress(ids, encoder.terminals).to_record()
            yield pa.RecordBatch.from_pylist(
                [position | metadata | {"grammar": grammar}], schema
            )
            position["offset"] += len(ids)

    spark = docs.sparkSession
    text = F.coalesce(F.make_valid_utf8(text_column), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    target_partitions = max(
        estimated_bytes(docs) // _INPUT_BYTES_PER_PART,
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = F.asc_nulls_last("id"), F.xxhash64("text")
    partitioned = texts.repartitionByRange(
        min(target_partitions, shuffle_partitions(spark)), *sort_keys
    )
    ordered = limit_batch_bytes(
        partitioned.sortWithinPartitions(*sort_keys), shard_bytes
    )
    ordered.mapInArrow(encode, _SHARD_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{path}/shards")

    sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = rows_before("size", Window.orderBy("part"))
    sizes.select(
        "part", start.alias("start"), (start + F.col("size")).alias("stop")
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_records(batches):
            ids = Grammar.from_record(shard["grammar"]).expand(0, shard["n_tokens"])
            offsets = sizes_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids[start:stop].tobytes() for start, stop in pairwise(offsets)
                    ],
                }
            )

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard.

    Only partitions that overlap the range are read, and only the grammar rules that cover it are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_records(batches):
            overlap_start = max(start, shard["start"])
            ids = Grammar.from_record(shard["grammar"]).expand(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})

    overlaps = F.greatest("start", F.lit(start)) < F.least("stop", F.lit(stop))
    part_bounds = (
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{path}/parts")
        .where(overlaps)
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    shards = _read_shards_with_offsets(spark, path).where(
        F.col("part").between(*part_bounds) & overlaps
    )
    return shards.select("start", "grammar").mapInArrow(
        decode, "start long, ids binary"
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with global ``start`` and ``stop`` offsets. ``parts`` is broadcast: it has one row per write task."""
    parts = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    shards = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").join(parts, "part")
    )
    start = F.col("start") + F.col("offset")
    return limit_batch_bytes(
        shards.withColumns({"start": start, "stop": start + F.col("n_tokens")})
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
