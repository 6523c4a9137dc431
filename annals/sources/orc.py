"""ORC writers shared by all jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from annals.session import run_concurrently
from annals.sources.files import Location, unique_name

# Hash dictionaries for string columns are faster to build than ORC's default red-black tree.
ORC_OPTIONS = {"compression": "snappy", "orc.dictionary.implementation": "hash"}


def write_orc(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write a new folder of Snappy-compressed ORC files, failing if it already exists."""
    df.write.options(**ORC_OPTIONS).orc(str(folder), partitionBy=list(partition_by))


def write_orc_files(dfs: Sequence[DataFrame], folder: Location) -> None:
    """Like ``write_orc``, but write one file per DataFrame, concurrently and without a shuffle."""

    def write_part(index: int, staging_dir: Location) -> None:
        part_dir = staging_dir / unique_name("_part")
        write_orc(dfs[index].coalesce(1), part_dir)
        for name in part_dir.names():
            (part_dir / name).move_to(
                staging_dir / name.replace("part-00000", f"part-{index:05d}")
            )
        part_dir.remove()

    with folder.drafted() as staging_dir:
        run_concurrently(
            folder.spark,
            *(partial(write_part, i, staging_dir) for i in range(len(dfs))),
        )
        (staging_dir / "_SUCCESS").create("")


def write_orc_if_absent(
    build_df: Callable[[], DataFrame],
    folder: Location,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically write an ORC folder, unless it already exists from an earlier attempt."""
    if not folder.exists():
        with folder.drafted() as staging_dir:
            write_orc(build_df(), staging_dir, partition_by)
