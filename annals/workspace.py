"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from annals.sources.files import Location, unique_name

_scratch_tables: ContextVar[list[Location] | None] = ContextVar(
    "passing_tables", default=None
)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return str(Location(spark, _shared_folder(spark)) / unique_name(prefix))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing a scratch table that is deleted when the application exits.

    Unlike a checkpointed RDD, the table supports column pruning and has an accurate size estimate.
    """
    spark = df.sparkSession
    folder = new_folder(spark, prefix)
    df.write.parquet(folder)
    if (scoped_tables := _scratch_tables.get()) is None:
        Location(spark, folder).remove_on_exit()
    else:
        scoped_tables.append(Location(spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the scratch tables written by ``materialize`` in this context when it exits.

    This keeps them from accumulating in long-running jobs such as streams.
    """
    scoped_tables: list[Location] = []
    token = _scratch_tables.set(scoped_tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table in scoped_tables:
            table.remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    scratch_dir = "file:" + tempfile.mkdtemp(prefix="annals-")
    Location(spark, scratch_dir).remove_on_exit()
    sc.setCheckpointDir(scratch_dir)
    return sc.getCheckpointDir()
