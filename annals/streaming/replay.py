"""Replay historical data into a streaming job, for example to backfill a new job.

Files are written to a staging folder, then moved to the input folder in batches by atomic rename.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from annals.sources.deliveries import Landing
from annals.sources.files import Location
from annals.sources.line_archive import restore_files
from annals.workspace import new_folder


def replay_rows_in_batches(
    df: DataFrame, folder: str, num_batches: int
) -> Iterator[int]:
    """Replay rows into ``folder`` as Parquet files in stored order, yielding after each batch."""
    spark = df.sparkSession
    staging_dir = Location(spark, new_folder(spark, "waiting"))
    target_dir = Location(spark, folder)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        str(staging_dir)
    )
    target_dir.make_folder()
    for batch_index, file_names in enumerate(
        _split_evenly(staging_dir.names(), num_batches)
    ):
        for name in file_names:
            (staging_dir / name).move_to(target_dir / name)
        yield batch_index
    staging_dir.remove()


def replay_deliveries_in_batches(
    lines_df: DataFrame, landing: Landing, num_batches: int
) -> Iterator[int]:
    """Replay archived CSV files into a landing folder in name order, yielding after each batch.

    A delivery may span batches. Each delivery is sealed after its last file is moved.
    """
    staging = Landing(
        landing.spark, new_folder(landing.spark, "waiting"), landing.format
    )
    restore_files(lines_df, staging)
    deliveries = staging.deliveries()
    files = [
        (run_date, file.name)
        for run_date, entries in deliveries.items()
        for file in entries
    ]
    landing.folder.make_folder()
    for batch_index, batch_files in enumerate(_split_evenly(files, num_batches)):
        for run_date, name in batch_files:
            (staging.folder / name).move_to(landing.folder / name)
            if name == deliveries[run_date][-1].name:
                landing.seal(run_date)
        yield batch_index
    staging.folder.remove()


def _split_evenly(items: Sequence, num_chunks: int) -> list[Sequence]:
    return [
        items[len(items) * i // num_chunks : len(items) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]
