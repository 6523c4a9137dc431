"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one *node*. Nodes whose signatures match in a band share
a *bucket*. They are linked if their exact similarity meets the threshold, and each connected
component is a cluster. A bucket may hold a third of the corpus, so its candidate pairs are never
enumerated. Instead, nodes are compared in *blocks* (the ``table`` column): a task holds a bounded
build side (``is_host``) in memory and streams a bounded probe side against it. There are two passes:

1. Each node is compared with the first node of each of its buckets. This takes linear work and
   connects most of any group of near duplicates.
2. In buckets that still span several clusters, the nodes outside the largest cluster probe every
   block whose build side has a node from the same bucket. Similar texts share a build side, so a
   few probes cover many pairs, and no edge is lost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from annals.llm.arrays import to_list_array, iter_chunks
from annals.llm.expressions import digest, valid_utf8_text, text_or_empty
from annals.llm.frames import enrich_from_lookup, unused_column_name, stored
from annals.llm.probminhash import (
    ShingleBag,
    ShingleBagBatch,
    band_hashes,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from annals.operators.identity import connected_components
from annals.operators.skew import HotKeys, lookup_join, shuffle_partitions

_CHUNK_BYTES, _ROW_BYTES = 256 << 10, 2 << 10
# Target text size of a block's build side. Each node counts as at least 1 / table_seats of a block.
_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_PAGE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity of two texts' count-weighted shingles.
        shingle_words: Number of lowercased, whitespace-separated words per shingle.
        bands: Number of LSH bands, each of ``band_size`` hashes. A pair with similarity ``s`` is
            missed with probability ``(1 - s ** band_size) ** bands``: 6 in 100,000 at 0.8.
        table_seats: Approximate maximum number of nodes on each side of a block. Does not affect
            the result. Larger blocks shuffle less text; smaller ones balance the load better.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    table_seats: int = 128


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the minimum ``doc_id`` in each document's cluster) and ``class_size``.

    Texts are never truncated. A text shorter than one shingle only matches texts with the same
    words, so null, empty and blank texts form one cluster. Every row counts towards the size,
    including duplicates. A row with a null id is assigned to its text's cluster, whose id is null
    only if all its members' ids are. Empty input returns an empty DataFrame.
    """
    clusters = _cluster_texts(docs, likeness).select("key", "head.doc_id", "class_size")
    return enrich_from_lookup(
        docs,
        digest(text_or_empty()),
        clusters,
        lambda cluster: {
            "class_id": cluster["doc_id"],
            "class_size": cluster["class_size"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to the row with the lowest id in each ``group_near_duplicates`` cluster.

    Null ids sort last. Ties are broken by hashes of the text and of the other columns, and only
    one of any identical rows is kept.
    """
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "rank")
    representatives = _cluster_texts(docs, likeness).filter("key = head.key")
    join_key = struct(digest(text_or_empty()).alias("key"), "doc_id")
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    # Ranking first lets Spark drop duplicate rows before the shuffle, which the join then reuses.
    return (
        docs.withColumn(key_col, join_key)
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            representatives.select(struct("key", "head.doc_id").alias(key_col)), key_col
        )
        .drop(key_col, rank_col)
    )


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each text digest (``key``) to its cluster's representative (``head``) and size."""
    keyed_docs = docs.select(
        digest(text_or_empty()).alias("key"), "doc_id", valid_utf8_text().alias("text")
    )
    nodes = stored(_build_nodes(keyed_docs, likeness), "nodes")
    members = stored(_find_shared_buckets(nodes), "bucket_members")
    texts = stored(
        _get_node_texts(nodes.join(members, "node", "left_semi"), keyed_docs),
        "compared_texts",
    )

    labels = _match_and_merge_labels(
        _build_initial_blocks(members, likeness), texts, likeness
    )
    label_updates = _match_and_merge_labels(
        _build_remaining_blocks(members, labels, likeness), texts, likeness
    )
    labelled = stored(
        _relabel(_with_labels(nodes.drop("bands"), labels), label_updates),
        "labelled_nodes",
    )
    representative = F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "key"))
    clusters = labelled.groupBy("label").agg(
        representative.alias("head"), F.sum("copies").alias("class_size")
    )
    clustered_nodes = lookup_join(labelled, stored(clusters, "heads"), ["label"])
    return clustered_nodes.select("key", "head", "class_size")


def _build_nodes(keyed_docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. Signatures are computed map-side to avoid shuffling text."""

    @arrow_udf("array<bigint>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        num_hashes = likeness.bands * likeness.band_size
        signatures = (
            compute_signatures(bags, num_hashes) for bags in _iter_bags(texts, likeness)
        )
        band_chunks = [band_hashes(chunk, likeness.bands) for chunk in signatures]
        return to_list_array(
            np.concatenate(band_chunks).ravel(),
            np.arange(len(texts) + 1) * likeness.bands,
        )

    return (
        keyed_docs.withColumns(
            {"bytes": octet_length("text"), "bands": compute_bands("text")}
        )
        .groupBy("key", "bytes")
        .agg(
            *map(
                expr,
                ("min(bands) AS bands", "min(doc_id) AS doc_id", "count(*) AS copies"),
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its ``size`` and ``first`` node."""
    entries = nodes.select("node", "bytes", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    return lookup_join(
        entries, stored(buckets.filter("size > 1"), "buckets"), ["bucket"], "inner"
    )


def _get_node_texts(nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes the id to avoid skew from exact duplicates."""
    join_key = struct("key", "doc_id").alias("row")
    joined = keyed_docs.select(join_key, "text").join(
        nodes.select(join_key, "node", "bands"), "row"
    )
    return joined.drop("row").dropDuplicates(["node"])


def _build_initial_blocks(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each node with the first node of each of its buckets, salting blocks as needed.

    A one-node build side is cheap to replicate, so blocks are a quarter full to balance the load.
    """
    salt = pmod(xxhash64("node"), ceil(4 * F.max("size") / likeness.table_seats))
    return (
        members.filter("node != first")
        .groupBy("first", "node")
        .agg(xxhash64("first", salt).alias("table"))
        .selectExpr("table", "stack(2, first, true, node, false) AS (node, is_host)")
        .distinct()
        .withColumn("label", col("node"))
    )


def _build_remaining_blocks(
    members: DataFrame, labels: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build blocks covering all pairs of nodes that share a bucket but have different labels.

    Two-node buckets are skipped because the first pass already compared them.
    """
    labelled = stored(
        _with_labels(members.filter("size > 2"), labels), "labelled_members"
    )
    split_buckets = stored(
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            count("*").alias("n"),
        )
        .filter("n > 1"),
        "split_buckets",
    )
    unresolved = lookup_join(labelled, split_buckets, ["bucket"], "inner")
    build_side = stored(_assign_build_side(unresolved, likeness), "hosts")
    probe_side = _assign_probe_side(
        build_side.select("node", "label", "table", inline("buckets"))
    )
    return _salt_blocks(
        build_side.drop("buckets"), stored(probe_side, "guests"), likeness
    )


def _assign_build_side(unresolved: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each node to the build side of one block (``table``) and list its ``buckets``.

    The block is derived from the node's largest bucket, which co-locates similar texts. ``stays``
    flags the buckets in which the node belongs to the largest cluster.
    """
    primary_buckets = stored(
        unresolved.groupBy("node", "label", "bytes").agg(
            expr("max(struct(size, bucket)).bucket AS home"),
            expr("collect_list(struct(bucket, label = largest AS stays)) AS buckets"),
        ),
        "homes",
    )
    block_fraction = greatest(
        col("bytes") / _BLOCK_BYTES, lit(1 / likeness.table_seats)
    )
    block_counts = stored(
        primary_buckets.groupBy("home").agg(
            ceil(F.sum(block_fraction)).alias("tables")
        ),
        "loads",
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), "tables")).alias("table")
    return lookup_join(primary_buckets, block_counts, ["home"]).select(
        "node", "label", block_id, "buckets"
    )


def _assign_probe_side(assignments: DataFrame) -> DataFrame:
    """Return one row per node and block (``table``) that it must probe.

    A node outside a bucket's largest cluster probes the blocks whose build side has a member of
    that bucket. A node's buckets mostly map to the same blocks, so their block lists are
    deduplicated before exploding. Blocks are hashed into pages to keep the lists short, and buckets
    with many probe nodes are salted across tasks.
    """
    blocks = stored(
        assignments.groupBy("bucket", "table").agg(F.max("stays").alias("stays")),
        "tables",
    )
    max_blocks = blocks.groupBy("bucket").count().agg(F.max("count")).first()[0] or 1
    page = pmod("table", lit(math.ceil(max_blocks / _BLOCKS_PER_PAGE))).alias("page")
    block_lists = blocks.groupBy("bucket", page).agg(
        expr("collect_list(struct(table, stays)) AS list")
    )
    # Two probe nodes only need to be compared in one of their two blocks.
    target_blocks = expr(
        "filter(list, other -> other.stays OR other.table <= table).table"
    )
    probe_nodes = assignments.filter("NOT stays")
    hot_keys = HotKeys.of(probe_nodes, ["bucket"])
    return (
        hot_keys.scatter(probe_nodes)
        .join(hot_keys.replicate(block_lists), hot_keys.columns)
        .groupBy("node", "label", "page")
        .agg(array_distinct(flatten(collect_list(target_blocks))).alias("tables"))
        .select("node", "label", explode("tables").alias("table"))
    )


def _salt_blocks(
    build_side: DataFrame, probe_side: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split large blocks by salting the probe side and replicating the build side to every salt."""
    num_salts = ceil(count("*") / likeness.table_seats).alias("sittings")
    all_salts = "sequence(0, sittings - 1)"
    probe_salt = "array(pmod(xxhash64(table, node), sittings))"
    return (
        build_side.withColumn("is_host", lit(True))
        .unionByName(probe_side.withColumn("is_host", lit(False)))
        .join(stored(probe_side.groupBy("table").agg(num_salts), "sittings"), "table")
        .withColumn("sitting", expr(f"explode(IF(is_host, {all_salts}, {probe_salt}))"))
        .select(xxhash64("table", "sitting").alias("table"), "is_host", "node", "label")
    )


def _match_and_merge_labels(
    block_members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare probe and build sides, and map linked labels (``node``) to a common ``label``."""
    edges = (
        block_members.join(texts, "node")
        .repartition(shuffle_partitions(block_members.sparkSession), "table")
        .sortWithinPartitions("table", desc("is_host"))
        .mapInArrow(partial(_link_batches, likeness), "label BIGINT, other BIGINT")
    )
    return stored(connected_components(stored(edges, "links")), "labels")


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF("label", "joint"), ["label"])
    return joined.withColumn("label", coalesce("joint", "label")).drop("joint")


class _BlockMember(NamedTuple):
    table: int
    is_host: bool
    label: int
    bands: np.ndarray
    bag: ShingleBag


def _iter_bags(
    texts: pa.Array, likeness: SimilarityConfig
) -> Iterator[ShingleBagBatch]:
    for chunk in iter_chunks(texts, _CHUNK_BYTES, _ROW_BYTES):
        yield ShingleBagBatch.of(chunk, likeness.shingle_words)


def _link_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_BlockMember]:
        for batch in batches:
            fields = (batch[name].to_pylist() for name in ("table", "is_host", "label"))
            bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1).copy()
            bags = (
                bag
                for bag_batch in _iter_bags(batch["text"], likeness)
                for bag in bag_batch.split()
            )
            yield from map(_BlockMember, *fields, bands, bags)

    edges = (
        edge
        for _, block in groupby(iter_members(), attrgetter("table"))
        for edge in _link_block(block, likeness.threshold - 1e-9)
    )
    while edge_batch := list(islice(edges, 10_000)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*edge_batch)], ["label", "other"]
        )


def _link_block(
    members: Iterator[_BlockMember], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the labels of all similar probe/build pairs."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = label = parents.get(parent, parent)
        return label

    build_side, build_bands = [], None
    for member in members:
        if member.is_host:
            build_side.append(member)
            continue
        if build_bands is None:
            build_bands = np.stack([node.bands for node in build_side])
        band_matches = (
            build_side[i]
            for i in np.flatnonzero((build_bands == member.bands).any(axis=1))
        )
        probe_root = find_root(member.label)
        if not (
            candidates := [
                node for node in band_matches if find_root(node.label) != probe_root
            ]
        ):
            continue
        upper_bounds = similarity_upper_bounds(
            member.bag, [node.bag for node in candidates]
        )
        for i in np.flatnonzero(upper_bounds >= threshold):
            node = candidates[i]
            probe_root, build_root = find_root(member.label), find_root(node.label)
            if (
                probe_root != build_root
                and similarity(member.bag, node.bag) >= threshold
            ):
                parents[probe_root] = build_root
                yield probe_root, build_root
