"""Test the generic operators against brute-force results on data with hot keys, ties and edge-case strings."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from playstats.operators.calendar import rolling_distinct_count
from playstats.operators.communities import item_communities, detect_communities
from playstats.operators.components import connected_components
from playstats.operators.edit_distance import pairs_within_one_edit
from playstats.operators.joins import join_dimension
from playstats.operators.keys import (
    filter_new_keys,
    first_per_key,
    prefilter_by_keys,
    drop_orphans,
)
from playstats.operators.numbering import number_rows
from playstats.operators.pagerank import pagerank
from playstats.operators.set_similarity import find_similar_sets
from playstats.session import using_settings
from tests.support import assert_rows, create_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def test_first_per_key_keeps_entire_row(spark):
    df = create_df(
        spark,
        "at int, key string, value string",
        [(2, "a", "late"), (1, "a", None), (3, None, "x")],
    )
    assert_rows(first_per_key(df, ["key"], "at"), [(1, "a", None), (3, None, "x")])


def test_prefilter_broadcasts_only_within_max_hashes(spark):
    stored = spark.range(100)
    incoming = spark.range(95, 105)
    assert prefilter_by_keys(stored, incoming, ["id"]).count() == 5
    assert prefilter_by_keys(stored, incoming, ["id"], max_hashes=9) is stored
    assert_rows(filter_new_keys(incoming, stored, ["id"]), spark.range(100, 105))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST], ids=["small parents", "large parents"]
)
def test_orphans_and_null_keys_are_dropped(spark, settings):
    children = create_df(spark, "id long", [(1,), (1,), (None,), (9,)])
    with using_settings(spark, settings):
        assert_rows(
            drop_orphans(children, spark.range(3), "id", spread_by="id"), [(1,), (1,)]
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_dimension_spreads_hot_key_across_partitions(spark, how):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 > 0, F.col("id") % 300)
    facts = spark.range(20_000).select(key.alias("key"), "id")
    first_key = 1 if how == "left_anti" else 0
    dimension = spark.range(first_key, 250).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with using_settings(spark, NO_BROADCAST | NO_COALESCE):
        joined = join_dimension(facts, dimension, "key", "id", how, sample=0.1)
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_rows([row[:-1] for row in rows], facts.join(dimension, "key", how))
    assert max(Counter(row.task for row in rows).values()) < 0.3 * len(rows)


def test_rows_are_numbered_across_partitions(spark, chance):
    values = [
        f"{chance.choice(['', 'same prefix ', '～', '🎵'])}{number}"
        for number in range(500)
    ]
    with using_settings(spark, NO_COALESCE):
        numbered = number_rows(
            create_df(spark, "value string", [(value,) for value in values]),
            [F.desc("value")],
            "n",
        )
    assert_rows(
        numbered, [(value, n) for n, value in enumerate(sorted(values, reverse=True))]
    )


def test_rolling_distinct_count(spark, chance):
    activity = [
        (chance.choice("aaabcdef"), chance.choice([0, 20, 60]) + chance.randrange(12))
        for _ in range(60)
    ]
    first_day = min(day for _, day in activity)
    last_day = max(day for _, day in activity)
    window_sizes = (1, 2, 7, 400)

    def to_date(day: int) -> date:
        return date(2018, 11, 1) + timedelta(days=day)

    expected = [
        (
            to_date(end),
            *[
                len({user for user, day in activity if end - n < day <= end})
                for n in window_sizes
            ],
            6,
        )
        for end in range(first_day, last_day + 1)
    ]
    df = create_df(
        spark, "who string, date date", [(user, to_date(day)) for user, day in activity]
    )
    assert_rows(
        rolling_distinct_count(df, "who", {f"n{n}": n for n in window_sizes}), expected
    )


@pytest.fixture
def events(chance) -> list[tuple]:
    def to_datetime(seconds: float) -> datetime:
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    times = [to_datetime(chance.randrange(-400, 400) / 2) for _ in range(300)] + [
        to_datetime(23),
        to_datetime(24),
    ] * 20
    return sorted(
        {(chance.choice("aaab"), time, chance.choice("wxyz")) for time in times}
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_all_pairs_within_one_edit_are_found_once(spark, chance):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🎵", repeat=length)
    ]
    texts += [f"symphony no. {number}" for number in range(25)] + ["copy"] * 4
    rows = [
        (chance.choice("gggh"), key, text)
        for key, text in enumerate(chance.sample(texts, len(texts)))
    ]
    expected = [
        (a[0], a[1], b[1], distance)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (distance := edit_distance(a[2], b[2])) <= 1
    ]
    assert_rows(
        pairs_within_one_edit(
            create_df(spark, "g string, k int, t string", rows), "g", "k", "t"
        ),
        expected,
    )


def test_connected_components_with_long_chain_and_hub(spark, chance):
    nodes = [f"n{number}" for number in chance.sample(range(1000), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges += [(b, a) for a, b in edges[::7]] + [("alone", "alone")]
    # A low edges_per_task keeps any task from seeing a whole component, which forces multiple iterations.
    with using_settings(spark, NO_COALESCE):
        components = connected_components(
            create_df(spark, "a string, b string", edges), edges_per_task=20
        )
    assert_rows(
        components,
        [(node, min(group)) for group in (chain, star, ring) for node in group],
    )


@pytest.mark.parametrize("dead_ends", [0, 3])
def test_pagerank(spark, chance, dead_ends):
    size, iterations = 12, 7
    weights = {
        (a, chance.randrange(size)): chance.randint(1, 9)
        for a in range(dead_ends, size)
        for _ in range(3)
    }
    weights |= {(size - 1, sink): 1 for sink in range(dead_ends)}
    out_weights = [
        sum(weight for (a, _), weight in weights.items() if a == node)
        for node in range(size)
    ]
    scores = [1 / size] * size
    for _ in range(iterations):
        inflow = [sum(scores[:dead_ends]) / size] * size
        for (a, b), weight in weights.items():
            inflow[b] += scores[a] * weight / out_weights[a]
        scores = [0.15 / size + 0.85 * flow for flow in inflow]

    edges = create_df(
        spark,
        "source int, target int, weight int",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    assert_rows(pagerank(edges, iterations), enumerate(scores))


def test_detects_planted_communities_despite_hub_item(spark, chance):
    links = {
        (member, member % 3 * 10 + chance.randrange(10))
        for member in range(90)
        for _ in range(8)
    }
    links |= {(member, 99) for member in range(90)} | {(0, item) for item in range(30)}
    by_item = {
        row.item: row
        for row in item_communities(
            create_df(spark, "member int, item int", sorted(links))
        ).collect()
    }
    groups = [
        {by_item[first + offset].community for offset in range(10)}
        for first in (0, 10, 20)
    ]
    assert [len(group) for group in groups] == [1, 1, 1] and len(
        set.union(*groups)
    ) == 3
    assert by_item[99].links == 90 and by_item[99].links_inside < 35


def test_communities_converge_to_local_modularity_optimum(spark, chance):
    links = sorted({(chance.randrange(150), chance.randrange(40)) for _ in range(700)})
    assignments = detect_communities(create_df(spark, "member int, item int", links))
    labels = [{row[0]: row.community for row in df.collect()} for df in assignments]
    for src_labels, dst_labels, edges in (
        (*labels, links),
        (*labels[::-1], [link[::-1] for link in links]),
    ):
        volumes = Counter(dst_labels[dst] for _, dst in edges)
        for node, community in src_labels.items():
            edge_counts = Counter(dst_labels[dst] for src, dst in edges if src == node)
            gains = {
                label: edge_counts[label] * len(edges)
                - edge_counts.total() * volumes[label]
                for label in volumes
            }
            assert gains[community] == max(gains.values())


def test_similar_sets_have_exact_scores_and_are_unaffected_by_bucket_splitting(
    spark, chance
):
    sets = {f"copy {number}": set(range(12)) for number in range(4)} | {
        "": set(range(13)),
        "small": {0, 1},
    }
    for number in range(80):
        pool = range(number % 4 * 30 + 20, number % 4 * 30 + 36)
        sets[f"user {number}"] = {0, 1, 2, *chance.sample(pool, chance.randint(5, 12))}
    eligible_sets = sorted(
        (owner, items) for owner, items in sets.items() if len(items) >= 10
    )
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets, 2)
    ]
    expected = {pair for pair in pairs if pair[3] >= 0.5}

    members = create_df(
        spark,
        "owner string, item int",
        [(owner, item) for owner in sets for item in sets[owner]],
    )
    actual = [
        tuple(row) for row in find_similar_sets(members, 0.5, min_size=10).collect()
    ]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 100
    assert {pair for pair in expected if pair[3] >= 0.7} <= set(actual)
    assert_rows(find_similar_sets(members, 0.5, min_size=10, crowded_above=2), actual)
