"""Tables maintained from a streaming change data capture (CDC) feed.

Changes may arrive arbitrarily late, so there is no watermark. Applying a batch is idempotent, so
Spark can safely replay the last batch after a restart.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from annals.dimension import Dimension
from annals.functions.rows import all_not_null
from annals.operators.feed import (
    CHANGE_ORDER_COLUMNS,
    is_delete,
    get_latest_changes,
    with_validity,
)
from annals.operators.skew import HotKeys, lookup_join
from annals.sources.files import unique_name
from annals.sources.store import Store
from annals.streaming.batches import append_increment, process_available_batches
from annals.workspace import materialize


@dataclass(frozen=True)
class CurrentTable:
    """A table holding the latest state of each entity (SCD Type 1).

    Deletes are stored as tombstones so a late-arriving older change can't restore a deleted entity.
    """

    store: Store
    dimension: Dimension
    max_increments: int = 16

    def follow(self, changes: DataFrame) -> None:
        """Apply the streamed changes that arrived since the last call."""
        process_available_batches(changes, self.apply, self.store)

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch of upserts and deletes."""
        append_increment(
            self.store, self._resolve(changes), self._resolve, self.max_increments
        )

    def read(self) -> DataFrame:
        """Return one row per active entity, with its latest ``change_id`` and ``changed_at``."""
        active_df = self._resolve(self.store.read()).filter(~is_delete())
        return active_df.select(*self.dimension.columns, "change_id", "changed_at")

    def _resolve(self, changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes, self.dimension)


@dataclass(frozen=True)
class ExactHistory:
    """An SCD Type 2 history with exact timestamps and support for late-arriving changes.

    Every change is stored with its validity interval, including no-ops, because a late change can
    make them effective. For each key, a batch recomputes history starting at the version valid at
    that key's earliest new change. It appends the revised rows and retracts the outdated ones by
    ``change_id`` and ``_revision``. Open and closed rows are stored in separate partitions, so file
    statistics let a batch skip rows that closed before its earliest change.

    A batch with at least ``rewrite_share`` times the stored row count would retract much of the
    table, forcing later batches and readers to join those retractions. It triggers a full rewrite
    instead. Each costs a bounded multiple of the batch, so total cost is linear in the feed size.
    """

    store: Store
    dimension: Dimension
    max_increments: int = 16
    rewrite_share: float = 0.25

    def follow(self, changes: DataFrame) -> None:
        """Apply the streamed changes that arrived since the last call."""
        process_available_batches(changes, self.apply, self.store)

    def apply(self, changes: DataFrame) -> None:
        """Merge one batch of changes into the history."""
        keys = self.dimension.keys
        batch_df = changes.filter(all_not_null(keys)).select(
            *CHANGE_ORDER_COLUMNS, "op", *self.dimension.columns
        )
        if self.store.current is None:
            self.store.publish(
                self._revised(batch_df), partition_by="_ended", clustered=True
            )
            return
        batch_start = batch_df.agg(F.min("changed_at")).scalar()
        if batch_df.count() >= self.rewrite_share * max(self.store.read().count(), 1):
            self._rewrite(batch_df, batch_start)
        else:
            self._append(batch_df, batch_start)

    def read(self) -> DataFrame:
        """Return one row per version, valid over the interval ``[valid_from, valid_to)``."""
        versions_df = self._stored(col("effective") & ~is_delete())
        valid_from = col("changed_at").alias("valid_from")
        return versions_df.select(
            "change_id", *self.dimension.columns, valid_from, "valid_to"
        )

    def _rewrite(self, batch_df: DataFrame, batch_start: Column) -> None:
        # Rows that closed before the batch's earliest change are copied unchanged.
        is_recent = _ends_at_or_after(batch_start)
        unchanged_df = self._stored(~is_recent.eqNullSafe(True))
        recent_df = self._stored(is_recent)
        revised_df = self._revised(
            recent_df.select(*batch_df.columns).unionByName(batch_df)
        )
        self.store.publish(revised_df.unionByName(unchanged_df), clustered=True)

    def _append(self, batch_df: DataFrame, batch_start: Column) -> None:
        outdated_df = self._outdated_by(batch_df, batch_start)
        revised_df = self._revised(
            outdated_df.select(*batch_df.columns).unionByName(batch_df)
        )
        retractions_df = outdated_df.drop(*self.dimension.attributes).withColumn(
            "_retracts", lit(True)
        )
        increment_df = revised_df.unionByName(retractions_df, allowMissingColumns=True)
        append_increment(self.store, increment_df, self._resolve, self.max_increments)

    def _stored(self, condition: Column) -> DataFrame:
        """Read unretracted rows matching ``condition``, which must not use attribute columns."""
        df = self.store.read().filter(condition)
        # Retractions only target earlier writes, so a state with a single write has none.
        return self._resolve(df) if self.store.published().writes > 1 else df

    def _revised(self, changes: DataFrame) -> DataFrame:
        hot_keys = HotKeys.of(changes, self.dimension.keys)
        return with_validity(changes, self.dimension, hot_keys).withColumns(
            {
                "_revision": lit(unique_name("revision")),
                "_retracts": lit(False),
                "_ended": expr("int(valid_to IS NOT NULL)"),
            }
        )

    def _outdated_by(self, batch_df: DataFrame, batch_start: Column) -> DataFrame:
        keys = self.dimension.keys
        earliest_df = batch_df.groupBy(*keys).agg(F.min("changed_at").alias("_since"))
        # Filter at the scan so rows closed before the batch's earliest change aren't shuffled.
        recent_df = self.store.read().filter(_ends_at_or_after(batch_start))
        matched_df = lookup_join(recent_df, earliest_df, keys, "inner")
        affected_df = matched_df.filter(_ends_at_or_after(col("_since"))).drop("_since")
        return self._resolve(materialize(affected_df, "outdated_changes"))

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Remove retraction records and the rows they retract."""
        keyed_df = df.withColumn("_row", struct("change_id", "_revision"))
        retracted_keys_df = keyed_df.filter("_retracts").select("_row")
        return (
            keyed_df.filter("NOT _retracts")
            .join(retracted_keys_df, "_row", "left_anti")
            .drop("_row")
        )


def _ends_at_or_after(timestamp: Column) -> Column:
    return col("valid_to").isNull() | (col("valid_to") >= timestamp)
