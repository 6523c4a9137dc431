"""Tests for surrogate version keys and connected components of linked accounts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import count_distinct, shiftright

from annals import OPEN_END, initial_history, merge_snapshot
from annals.operators.identity import connected_components, with_version_keys
from annals.queries.timeline import assign_version_keys
from tests.support import (
    ACCOUNTS,
    FEB,
    JAN,
    assert_matches_sql,
    bag,
    make_df,
    make_history,
    snapshot,
)

NUMBERED_VERSIONS_SQL = """
    SELECT user_id, eff_dt, max(exp_dt) AS exp_dt, row_number() OVER w AS version_no,
           max(exp_dt) = DATE '2099-12-31' AND lead(eff_dt) OVER w IS NULL AS is_current
    FROM user_history
    WHERE user_id IS NOT NULL AND eff_dt <= exp_dt
    GROUP BY user_id, eff_dt
    WINDOW w AS (PARTITION BY user_id ORDER BY eff_dt)
"""


def test_versions_are_numbered_and_have_unique_keys(spark, any_dir):
    versions_df = assign_version_keys(spark, any_dir)
    assert_matches_sql(versions_df.drop("version_key"), any_dir, NUMBERED_VERSIONS_SQL)
    key_counts = bag(versions_df.select("version_key"))
    assert set(key_counts.values()) == {1} and (None,) not in key_counts


def test_version_keys_are_stable_across_runs(spark):
    def collect_version_keys(df):
        return bag(
            with_version_keys(df, ACCOUNTS).select("id", "eff_dt", "version_key")
        )

    before_df = make_history(
        spark, ("b", "x", 1, JAN, OPEN_END), ("c", "x", 1, JAN, OPEN_END)
    )
    after_df = merge_snapshot(
        before_df, snapshot(spark, ("a", "x", 1), ("b", "x", 2)), ACCOUNTS, FEB
    )
    assert collect_version_keys(before_df) < collect_version_keys(
        after_df.union(after_df).repartition(3)
    )


def test_version_keys_are_unique_despite_hash_collisions(spark):
    accounts_df = spark.range(200_000).selectExpr(
        "string(id) AS id", "'x' AS label", "0 AS balance"
    )
    versions_df = with_version_keys(
        initial_history(accounts_df, ACCOUNTS, JAN), ACCOUNTS
    )
    key_count, hash_count = versions_df.agg(
        count_distinct("version_key"), count_distinct(shiftright("version_key", 10))
    ).first()
    assert hash_count < key_count == 200_000


@pytest.mark.usefixtures("any_size")
def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges = [
        edge for edge in chain_edges + star_edges + random_edges if edge[0] != edge[1]
    ]

    expected = {}
    for edge in edges:
        component = frozenset().union(*(expected.get(node, {node}) for node in edge))
        expected |= dict.fromkeys(component, component)

    edges_df = make_df(
        spark, [*edges, *edges[:9], (5000, 5000), (5001, None)], "a INT, b INT"
    )
    actual = defaultdict(list)
    for row in connected_components(edges_df).collect():
        actual[row.label].append(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
