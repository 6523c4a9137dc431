"""Hot key detection and data skew mitigation.

An import account, a null ID or a repeatedly loaded row can make up a large share of a table.
Adaptive query execution splits such keys only in plain joins fed directly by two shuffles, never
in windows or after an aggregation. The operators therefore detect hot keys from a sample and
handle them separately. Without hot keys, their query plans are unaffected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from annals.functions.rows import as_struct, quoted

# A key is hot, and is salted into slices, once it exceeds this fraction of a shuffle partition.
_SLICE_SHARE = 0.25
_SAMPLE_BYTES_PER_PARTITION = 32 * 1024
_MIN_SAMPLE_FRACTION = 1e-4

KeyFingerprint = str | int | None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return _estimated_bytes(df) <= _broadcast_threshold_bytes(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task. Falsy if there are none.

    The set of hot keys affects only how work is distributed, never the result. Each hot key has
    more than a quarter of a shuffle partition's rows, so there are fewer than four per partition at
    any data size. The uncompressed size of its rows also exceeds the session's broadcast threshold.

    Attributes:
        keys: The key columns.
        mark: SQL expression for the key fingerprint. A single string or integer key is used as is,
            which allows predicate pushdown. Other keys are hashed.
        slices: The number of slices (salt buckets) for each hot key, by fingerprint.
        salt: The name of the salt column.
    """

    keys: tuple[str, ...]
    mark: str = ""
    slices: Mapping[KeyFingerprint, int] = field(default_factory=dict)
    salt: str = "_salt"

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], salt: str = "_salt") -> HotKeys:
        """Detect hot keys in ``df``, including null keys, by sampling the key columns.

        This triggers a Spark job, so ``df`` should be cheap to scan. On-disk size is no indicator
        of skew, because duplicate rows compress best.
        """
        key_types = {key: df.schema[key].dataType for key in keys}
        if len(keys) == 1 and isinstance(key_types[keys[0]], StringType | IntegralType):
            fingerprint_sql = quoted(keys[0])
        elif any(
            "collate" in data_type.simpleString() for data_type in key_types.values()
        ):
            # Under a collation, equal keys can have different hashes.
            return cls(tuple(keys), salt=salt)
        else:
            # Cast so that equal keys hash the same across tables with different key types.
            casts = (
                f"try_cast({quoted(key)} AS {key_types[key].simpleString()})"
                for key in keys
            )
            fingerprint_sql = f"xxhash64({', '.join(casts)})"
        return cls(
            tuple(keys),
            fingerprint_sql,
            _estimate_slice_counts(df, fingerprint_sql),
            salt,
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def columns(self) -> list[str]:
        """The columns to shuffle on after ``scatter`` and ``replicate``."""
        return [*self.keys, self.salt] if self else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row of a hot key to one of the key's slices.

        The salt hashes the row content to spread distinct rows and the input partition ID to spread
        duplicates. Neither depends on row order, so a retried task produces the same salts.
        """
        if not self:
            return df
        row_hash = xxhash64(as_struct(df.columns), spark_partition_id())
        salt = when(
            self._is_among(self.slices), pmod(row_hash, self._slice_count())
        ).otherwise(0)
        return df.withColumn(self.salt, salt.cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt value."""
        if not self:
            return df
        return df.withColumn(
            self.salt, explode(sequence(lit(0), self._slice_count() - 1))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        is_hot = self._is_among(self.slices)
        return df.filter(~is_hot), df.filter(is_hot)

    def _is_among(self, fingerprints: Collection[KeyFingerprint]) -> Column:
        """Build a membership predicate that is never null, so negating it selects all other rows."""
        fingerprint = expr(self.mark)
        non_null_values = [value for value in fingerprints if value is not None]
        is_match = fingerprint.isin(non_null_values) if non_null_values else lit(False)
        return (
            fingerprint.isNull() | is_match
            if None in fingerprints
            else fingerprint.isNotNull() & is_match
        )

    def _slice_count(self) -> Column:
        fingerprints_by_count = defaultdict(list)
        for fingerprint, count in self.slices.items():
            fingerprints_by_count[count].append(fingerprint)
        return coalesce(
            *(
                when(self._is_among(fingerprints_by_count[n]), n)
                for n in fingerprints_by_count
            ),
            lit(1),
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    ``how`` must not preserve unmatched lookup rows. The few lookup rows for hot keys are broadcast
    to avoid shuffling the skewed rows. Pass ``hot`` if ``df`` is expensive to sample and its hot
    keys are known from its source.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if hot is None:
        hot = HotKeys.of(df, keys)
    if not hot:
        return df.join(lookup, list(keys), how)
    (regular_rows, hot_rows), (_, hot_lookup) = hot.split(df), hot.split(lookup)
    hot_joined = hot_rows.join(broadcast(hot_lookup), list(keys), how)
    return regular_rows.join(lookup, list(keys), how).unionByName(hot_joined)


def skew_safe_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a full outer join where either or both sides may have hot keys.

    Each side is salted on its own hot keys and replicated for the other's. A row with no match in
    one slice may still match in another, so unmatched rows are found separately with anti joins.
    """
    left_hot_keys = HotKeys.of(left, keys, salt="_left_salt")
    right_hot_keys = HotKeys.of(right, keys, salt="_right_salt")
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(keys), "full")

    salted_left = right_hot_keys.replicate(left_hot_keys.scatter(left))
    salted_right = left_hot_keys.replicate(right_hot_keys.scatter(right))
    joined = salted_left.join(
        salted_right, sorted({*left_hot_keys.columns, *right_hot_keys.columns})
    )
    for side, other_side, hot_keys in (
        (left, right, left_hot_keys),
        (right, left, right_hot_keys),
    ):
        unmatched = lookup_join(
            side, other_side.select(*keys).distinct(), keys, "left_anti", hot_keys
        )
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.drop(left_hot_keys.salt, right_hot_keys.salt)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key if no key is hot, so downstream per-key operations share one shuffle.

    Otherwise return ``df`` unchanged. The caller's first aggregation, at a finer grain, then
    reduces the hot keys on the map side and distributes their remaining rows.
    """
    return df if HotKeys.of(df, keys) else df.repartition(*keys)


def _estimate_slice_counts(
    df: DataFrame, fingerprint_sql: str
) -> dict[KeyFingerprint, int]:
    spark = df.sparkSession
    size_bytes = _estimated_bytes(df)
    num_partitions = shuffle_partitions(spark)
    broadcast_threshold = _broadcast_threshold_bytes(spark)
    total_slices = math.ceil(num_partitions / _SLICE_SHARE)
    fraction = _SAMPLE_BYTES_PER_PARTITION * num_partitions / max(size_bytes, 1)
    fraction = min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0)
    sample = df.selectExpr(f"{fingerprint_sql} AS mark").sample(fraction, seed=0)
    most_frequent = (
        # For small inputs, counting in a single task is faster than starting a shuffle.
        (sample.coalesce(1) if size_bytes <= broadcast_threshold else sample)
        .rollup("mark")
        .agg(expr("count(*) AS n"), expr("grouping_id() AS is_total"))
        .orderBy(desc("is_total"), desc("n"))
        .take(total_slices + 1)
    )
    if not most_frequent:
        return {}
    total, *key_counts = most_frequent
    rows_per_slice = max(
        total.n / total_slices,
        fraction * broadcast_threshold / df._jdf.schema().defaultSize(),
        1,
    )
    return {
        row.mark: math.ceil(row.n / rows_per_slice)
        for row in key_counts
        if row.n > rows_per_slice
    }


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
