"""Suppression list that prevents old and new snapshots from reintroducing erased keys.

It is stored outside the states, so it survives rollbacks and rebuilds. It holds only key hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, to_json

from annals.dimension import Dimension
from annals.functions.rows import array_of, all_not_null
from annals.operators.skew import lookup_join
from annals.sources.files import unique_name
from annals.sources.orc import write_orc_if_absent
from annals.sources.store import Store


def suppress_keys(store: Store, erased_keys: DataFrame, dimension: Dimension) -> None:
    """Add the hashes of ``erased_keys`` to the store's suppression list."""
    new_keys = exclude_suppressed_keys(
        store, erased_keys.filter(all_not_null(dimension.keys)), dimension
    )
    key_hashes = new_keys.select(_key_hash(dimension)).distinct()
    write_orc_if_absent(lambda: key_hashes, store.root / "erased" / unique_name("keys"))


def exclude_suppressed_keys(
    store: Store, df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Filter out rows whose keys are on the store's suppression list."""
    folder = store.root / "erased"
    if not (names := folder.names()):
        return df
    suppressed_hashes = store.spark.read.schema("_digest STRING").orc(
        [str(folder / name) for name in names]
    )
    rows_with_hash = df.select("*", _key_hash(dimension))
    return lookup_join(
        rows_with_hash, suppressed_hashes, ["_digest"], "left_anti"
    ).drop("_digest")


def _key_hash(dimension: Dimension) -> Column:
    return sha2(to_json(array_of(dimension.keys, "string({c})")), 256).alias("_digest")
