"""Benchmark contamination detection using MinHash containment search.

A benchmark item is much shorter than a document that quotes it, so Jaccard similarity is not
useful. This module uses containment: the fraction of an item's word shingles found in a document.

Items are bucketed by shingle count, in powers of two. Each item keeps its smallest hashes as a
bottom-k MinHash sketch, with k set by its bucket. A document's sketch holds all its hashes up to
the largest in any item sketch, so it grows with the document and long documents lose no recall.
The fraction of an item's sketch found in a document estimates containment. Since k exceeds the
number of shingles that a matching item in the bucket can be missing, there are no false negatives.
Candidate pairs are then verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    row_number,
    struct,
    transform,
    xxhash64,
)

from annals.llm.expressions import digest, let, extract_matches, text_or_empty
from annals.llm.frames import enrich_from_lookup, stored
from annals.operators.skew import lookup_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sketch hashes beyond the number allowed to be missing, so one common phrase can't create a candidate.
_EXTRA_SKETCH_HASHES = 3


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and ``best_item`` with its ``containment``.

    ``items`` has the columns ``item_id`` and ``text``. A document is contaminated if it contains at
    least a ``threshold`` fraction of an item's distinct shingles. Words are lowercased runs of
    letters and digits, so matching ignores case, punctuation and line breaks. Ties for the best
    item go to the lowest id. Clean documents have a null best item and a containment of 0.

    Texts that are null or shorter than one shingle never match; long texts are not truncated.
    Results depend only on the text, so null ids and duplicate rows are handled like any other row.
    Duplicate items count once, items with a null id are included, and either DataFrame may be
    empty.
    """
    best_item = F.min(struct(-col("containment"), isnull("item_id"), "item_id"))[
        "item_id"
    ]
    matches = (
        find_contained_items(docs, items, threshold, shingle_size)
        .groupBy("key")
        .agg(
            count("*").alias("n"),
            best_item.alias("item"),
            F.max("containment").alias("share"),
        )
    )
    return enrich_from_lookup(
        docs,
        digest(text_or_empty()),
        stored(matches, "contaminated"),
        lambda match: {
            "contaminated": match.isNotNull(),
            "n_items": coalesce(match["n"], lit(0)),
            "best_item": match["item"],
            "containment": coalesce(match["share"], lit(0.0)),
        },
    )


def find_contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Return the text digest (``key``), ``item_id`` and exact ``containment`` of each match."""
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need words"
        )
    texts = docs.select(digest(text_or_empty()).alias("key"), "text")
    item_shingles = _item_shingles(items, threshold, shingle_size)
    candidates = stored(
        _find_candidate_pairs(texts, item_shingles, threshold, shingle_size),
        "candidates",
    )

    doc_shingles = (
        lookup_join(texts, candidates.select("key").distinct(), ["key"], "left_semi")
        .dropDuplicates(["key"])
        .select(
            "key", explode(array_distinct(_shingles(shingle_size))).alias("shingle")
        )
    )
    return (
        candidates.join(item_shingles, "item")
        .join(doc_shingles, ["key", "shingle"])
        .groupBy("key", "item", "item_id", "size", "may_lack")
        .count()
        .filter("count >= size - may_lack")
        .selectExpr("key", "item_id", "count / size AS containment")
    )


def _item_shingles(items: DataFrame, threshold: float, shingle_size: int) -> DataFrame:
    """Explode items into distinct shingles, with item ``size`` and allowed misses (``may_lack``)."""
    return stored(
        items.select("item_id", "text")
        .distinct()
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            array_distinct(_shingles(shingle_size)).alias("shingles"),
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("may_lack", _max_missing_shingles(col("size"), threshold))
        .withColumn("shingle", explode("shingles"))
        .drop("shingles"),
        "item_shingles",
    )


def _build_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's sketch hashes and the number a document must match (``needed``).

    Shingles shared between items, such as a common question prefix, rank after unique ones.
    Otherwise every document containing that phrase would join to every such item.
    """
    hashed = item_shingles.select(
        "item", "size", "may_lack", xxhash64("shingle").alias("hash")
    )
    bucket_limit = F.pow(2, ceil(log2("size")))
    sketch_size = least(
        "size", _max_missing_shingles(bucket_limit, threshold) + _EXTRA_SKETCH_HASHES
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    return (
        lookup_join(hashed, hashed.groupBy("hash").count(), ["hash"])
        .withColumn("rank", rank)
        .filter(col("rank") <= sketch_size)
        .select("hash", "item", "rank", (sketch_size - col("may_lack")).alias("needed"))
    )


def _find_candidate_pairs(
    texts: DataFrame, item_shingles: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose sketches share the required number of hashes.

    The sketches are materialized so Spark has accurate size statistics. It broadcasts them if they
    are small, and otherwise shuffles by hash and splits skewed partitions.
    """
    sketches = stored(_build_sketches(item_shingles, threshold), "item_sketches")
    max_hash = sketches.agg(F.max("hash")).first()[0]
    return (
        texts.select("key", explode(_shingles(shingle_size)).alias("shingle"))
        .select("key", xxhash64("shingle").alias("hash"))
        .filter(col("hash") <= lit(max_hash))
        .join(sketches, "hash")
        .groupBy("key", "item", "needed")
        .agg(count_distinct("rank").alias("hits"))
        .filter("hits >= needed")
        .select("key", "item")
    )


def _max_missing_shingles(size: Column, threshold: float) -> Column:
    return (size - greatest(ceil(size * threshold - 1e-9), lit(1))).cast("int")


def _shingles(shingle_size: int) -> Column:
    def build_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(F.size(words) - shingle_size + 1, lit(0))
        )
        return transform(
            start_words,
            lambda _, start: concat_ws(
                " ", *(words[start + i] for i in range(shingle_size))
            ),
        )

    return let(extract_matches(lower(text_or_empty()), _WORD_PATTERN), build_shingles)
