"""Tests for stratified sharding: shard balance, source proportions and output files."""

from collections import Counter

import pyarrow.parquet as pq

from playstats.llm import queries
from playstats.llm.sharding import assign_shards, write_shards
from playstats.session import using_settings
from tests.llm.corpus import NO_BROADCAST
from tests.support import assert_rows, create_df


def assert_balanced(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_are_stratified_regardless_of_partitioning(spark):
    sizes = {"hot": 700, "warm": 210, None: 70, "cold": 23}
    docs = create_df(
        spark, "doc_id long, source string", list(enumerate(Counter(sizes).elements()))
    )
    rows = assign_shards(docs, 7).collect()
    assert_balanced(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in sizes.items()
    )
    with using_settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "3"}):
        assert_rows(assign_shards(docs.repartition(5), 7), rows)
    assert len(set(assign_shards(docs, 7, seed=1).collect()) & set(rows)) < 20


def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(spark):
    input_rows = [(None, None, None), (None, "", None), (1, "long " * 200_000, "a")] + [
        (2, "same", "a")
    ] * 40
    input_rows += [(doc_id, "other", "a") for doc_id in range(3, 160)]
    docs = create_df(
        spark,
        "doc_id long, text string, source string, key int, Slot string",
        [(*r, 7, "x") for r in input_rows],
    )
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == ["doc_id", "text", "source", "key", "shard", "slot"]
    rows = sharded_df.collect()
    assert_balanced(rows, 4)
    assert_rows([row[:3] for row in rows], input_rows)
    assert len({row.shard for row in rows if row.doc_id == 2}) == 4


def test_fewer_rows_than_shards(spark):
    assert_balanced(
        assign_shards(create_df(spark, "source string", [("a",), ("b",)]), 5).collect(),
        5,
    )


def test_shard_files_are_sorted_by_slot(spark, sample_data, tmp_path):
    sharded_df = queries.stratified_shards(spark, sample_data)
    assert_balanced(sharded_df.collect(), 24)
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows_written = 0
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        rows_written += len(slots)
    assert rows_written == queries.read_corpus(spark, sample_data).count()


def test_empty_tables(spark, empty_corpus):
    assert queries.stratified_shards(spark, empty_corpus).collect() == []
