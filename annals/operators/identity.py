"""Generate surrogate keys for versions and durable keys for groups of linked accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lead,
    least,
    lit,
    raise_error,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from annals.dimension import Dimension
from annals.functions.dates import is_open
from annals.operators.skew import HotKeys, is_broadcastable, lookup_join
from annals.operators.timeline import version_window, deduplicate_versions
from annals.workspace import materialize

# Version key layout: 22 bits for the start date (enough for years 1 to 9999), hash, tiebreaker.
_HASH_BITS = 31
_TIE_BITS = 10


def with_version_keys(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate by key and start date, then add ``version_no``, ``is_current`` and ``version_key``.

    A plain 64-bit hash collides at a few billion versions. The version key instead packs the start
    date, a short hash of the business key, and a tiebreaker among the versions that share both. It
    is unique, needs no global sort, and is unaffected by versions that start on other dates.
    """
    keys = dimension.keys
    window = version_window(keys)
    day_offset = expr("bigint(datediff(eff_dt, DATE'0001-01-01'))")
    bucket = shiftleft(day_offset, _HASH_BITS) + shiftrightunsigned(
        xxhash64(*keys), 64 - _HASH_BITS
    )
    tiebreaker = row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    version_key = when(
        col("_tie") < 2**_TIE_BITS, shiftleft("_bucket", _TIE_BITS) + col("_tie")
    ).otherwise(raise_error("too many versions share a start day and a key hash"))
    return (
        deduplicate_versions(history, dimension)
        .select(
            "*",
            row_number().over(window).alias("version_no"),
            (is_open() & lead("eff_dt").over(window).isNull()).alias("is_current"),
            bucket.alias("_bucket"),
        )
        .withColumn("_tie", tiebreaker)
        .withColumn("version_key", version_key)
        .drop("_bucket", "_tie")
    )


def resolve_account_groups(
    history: DataFrame, links: DataFrame, key: str, linked_key: str
) -> DataFrame:
    """Assign each account in the history or in ``links`` to its transitively linked group.

    ``durable_id`` is the group's smallest ID, ``group_accounts`` its size and ``first_eff_dt`` the
    start date of its earliest version.
    """
    linked_accounts = links.select(explode(array(key, linked_key)).alias(key))
    components = connected_components(links.select(key, linked_key)).toDF(key, "_group")
    accounts = materialize(
        history.select(key, "eff_dt")
        .unionByName(linked_accounts, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("eff_dt").alias("_since"), F.max("_group").alias("_group")),
        "accounts",
    )
    members = accounts.filter("_group IS NOT NULL")
    groups = members.groupBy("_group").agg(
        F.min(key).alias("durable_id"),
        count("*").alias("group_accounts"),
        F.min("_since").alias("first_eff_dt"),
    )
    singletons = accounts.filter("_group IS NULL").select(
        key,
        col(key).alias("durable_id"),
        lit(1).cast("bigint").alias("group_accounts"),
        col("_since").alias("first_eff_dt"),
    )
    return singletons.unionByName(
        lookup_join(members, groups, ["_group"]).drop("_group", "_since")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` linked to another in the edge list ``pairs``.

    Nodes share a label if and only if a path connects them. Each iteration contracts neighbourhoods
    into single nodes, chosen by a hash that is reseeded per iteration (Bögeholz et al.,
    "In-database connected component analysis", 2020). The graph shrinks geometrically, so a path
    of any length takes a logarithmic number of iterations, and a single edge or a star takes one.
    """
    edges = _materialize_edges(pairs.toDF("node", "neighbour"))
    label_mappings = []
    while not edges.isEmpty():
        # Small graphs use broadcast joins, so they don't need hot key detection.
        hot_keys = None if is_broadcastable(edges) else HotKeys.of(edges, ["node"])
        representatives = materialize(
            _propagate_labels(edges, hot_keys, seed=len(label_mappings)), "leaders"
        )
        label_mappings.append(representatives)
        contracted = edges.filter("node < neighbour")
        for _ in range(2):
            contracted = lookup_join(
                contracted, representatives, ["node"], hot=hot_keys
            ).selectExpr("neighbour AS node", "label AS neighbour")
        edges = _materialize_edges(contracted)

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for representatives in reversed(label_mappings):
        labels = lookup_join(
            representatives, labels.toDF("label", "_later"), ["label"]
        ).selectExpr("node", "coalesce(_later, label) AS label")
    return labels


def _materialize_edges(pairs: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, excluding self-loops."""
    bidirectional_expr = (
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return materialize(
        pairs.filter("node != neighbour").selectExpr(bidirectional_expr).distinct(),
        "edges",
    )


def _propagate_labels(
    edges: DataFrame, hot_keys: HotKeys | None, seed: int
) -> DataFrame:
    """Label each node with its lowest-hash neighbour or that neighbour's, whichever hashes lower."""

    def hash_rank(node_column: str) -> Column:
        return expr(
            f"struct(xxhash64({seed}, {node_column}) AS rank, {node_column} AS id)"
        )

    best_neighbour = F.min(hash_rank("neighbour"))["id"].alias("_best")
    best_neighbours = materialize(
        edges.groupBy("node").agg(best_neighbour), "best_neighbours"
    )
    first_hops = best_neighbours.selectExpr("node AS _follower", "_best AS node")
    return lookup_join(first_hops, best_neighbours, ["node"], hot=hot_keys).select(
        col("_follower").alias("node"),
        least(hash_rank("node"), hash_rank("_best"))["id"].alias("label"),
    )
