"""Tests for the cost of community detection iterations once most nodes have converged."""

import logging
import random

from playstats.operators.communities import item_communities
from tests.support import counting_bytes, create_df


def test_converged_members_are_not_broadcast_every_iteration(spark, tmp_path, caplog):
    rng = random.Random(0)
    num_stable_members = 200_000
    random_edges = sorted(
        {(-1 - rng.randrange(30), rng.randrange(40)) for _ in range(400)}
    )
    edges = create_df(spark, "member long, item long", random_edges).union(
        spark.range(num_stable_members).selectExpr("id", "100 + id % 4")
    )
    with caplog.at_level(
        logging.INFO, "playstats.operators.communities"
    ), counting_bytes(spark, tmp_path) as metrics:
        assignments = {row.item: row for row in item_communities(edges).collect()}
    assert sum("items moved" in message for message in caplog.messages) >= 3
    assert [assignments[item].links_inside for item in range(100, 104)] == [
        num_stable_members // 4
    ] * 4
    assert 0 < metrics["returned"] < 45 * num_stable_members
