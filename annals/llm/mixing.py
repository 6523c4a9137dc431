"""Weighted source mixing using hash-based document sampling.

Each source is repeated in full as many times as its target allows. The remainder is filled with
documents whose hash is below a threshold. The threshold is found from word-count histograms by hash
bucket: first over the whole source, then only within the bucket where the budget is reached. Text
is never shuffled, documents are never sorted, and large sources are aggregated map-side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from annals.llm.expressions import text_or_empty, split_words
from annals.llm.frames import enrich_from_lookup, unused_column_name, stored
from annals.operators.skew import lookup_join

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document and ``budget``, with the number of ``copies`` in the mix.

    A budget is a fraction of the total word count, split across sources by ``weights``. Weights are
    either keyed by source name (unlisted sources get 0) or assigned round-robin to sources sorted
    by code point, nulls last. Each ``target`` is capped at ``max_repeats`` times ``source_size``,
    and the excess is redistributed to the other sources by weight. Documents are never split, so a
    source misses its target by at most half of one document's ``size``. Mixes are nested: a smaller
    budget selects a subset of a larger one.

    The result depends only on the rows and ``seed``. Null sources and ids are treated as ordinary
    values. Null and empty texts have size 0 and no copies; long texts are not truncated. Duplicate
    rows (same source, id and text) are all counted, and are included or excluded together as one
    document. Empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_repeats) < 0
    ):
        raise ValueError(
            "weights and budgets must be given, and nothing may be negative"
        )
    source_key = struct(col("source").cast("string").alias("name"))
    word_count = size(split_words(text_or_empty())).cast("bigint")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLE_HASH_BITS
    )

    doc_hashes = stored(
        docs.select(source_key, word_count, sample_hash).toDF("key", "size", "draw"),
        "draws",
    )
    source_sizes = doc_hashes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = stored(
        _allocate_budgets(source_sizes, weights, budgets, max_repeats), "targets"
    )
    quota_struct = struct("budget", "source_size", "target", "passes", "threshold")
    quotas = (
        targets.join(
            _compute_sampling_thresholds(doc_hashes, targets), ["key", "budget"], "left"
        )
        .groupBy("key")
        .agg(collect_list(quota_struct).alias("quotas"))
    )

    quota_col = unused_column_name(docs, "quota")
    quota = col(quota_col)
    copies = when(
        col("size") > 0,
        quota["passes"] + (sample_hash < quota["threshold"]).cast("int"),
    )
    return (
        enrich_from_lookup(
            docs,
            source_key,
            stored(quotas, "quotas"),
            lambda match: {quota_col: match["quotas"]},
        )
        .withColumn("size", word_count)
        .withColumn(quota_col, explode(quota))
        .withColumns(
            {field: quota[field] for field in ("budget", "source_size", "target")}
        )
        .withColumn("copies", copies.otherwise(0).cast("int"))
        .drop(quota_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    selected = mixed_docs.filter(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(1), "copies")))


def _allocate_budgets(
    source_sizes: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budgets: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Compute ``target``, full ``passes`` and remaining words (``wanted``) per source and budget.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, capping
    all earlier sources and splitting the remainder among the rest gives a level in words per unit
    weight. Redistribution converges at the highest level. Each window holds one row per source.
    """
    cap_window = Window.partitionBy("budget").orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "key"
    )
    budget_window = Window.partitionBy("budget")
    capped_words = F.sum("cap").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    cumulative_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_weight = (
        F.sum("weight").over(budget_window) - cumulative_weight + col("weight")
    )
    budget_words = col("budget") * F.sum("source_size").over(budget_window)
    target = least(
        "cap", col("weight") * coalesce(F.max("level").over(budget_window), lit(0))
    )
    return (
        source_sizes.withColumn("weight", _source_weight(weights))
        .withColumn("cap", col("source_size") * float(max_repeats))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level",
            when(
                col("weight") > 0,
                try_divide(budget_words - capped_words, remaining_weight),
            ),
        )
        .select("key", "budget", "source_size", target.alias("target"))
        .withColumn("passes", expr("bigint(round(target)) div nullif(source_size, 0)"))
        .withColumn("wanted", expr("bigint(round(target)) - passes * source_size"))
    )


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    source_name = col("key.name")
    if isinstance(weights, Mapping):
        cases = (
            when(source_name.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash ``threshold`` that samples closest to ``wanted`` words per source and budget."""
    keys = ["key", "prefix"]
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    boundaries = targets.select(
        "key", "budget", "wanted", lit(0).cast("bigint").alias("prefix")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = doc_hashes.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        histogram = (
            lookup_join(
                prefixed, boundaries.select(*keys).distinct(), keys, "left_semi"
            )
            .groupBy(*keys, shiftright("draw", shift).alias("bucket"))
            .agg(
                *map(
                    expr,
                    ("sum(size) AS words", "min(draw) AS low", "max(draw) AS high"),
                )
            )
            .withColumn("below", F.sum("words").over(cumulative_window) - col("words"))
        )
        boundaries = stored(
            histogram.join(boundaries.select(*keys, "budget", "wanted"), keys)
            .withColumns({"wanted": expr("wanted - below"), "prefix": col("bucket")})
            .filter("wanted >= 0 AND wanted < words"),
            "boundaries",
        )
        if boundaries.filter("low < high").isEmpty():
            break
    return boundaries.selectExpr(
        "key", "budget", "low + int(2 * wanted >= words) AS threshold"
    )
