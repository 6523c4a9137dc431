"""Read all lines of text files in parallel and flag the first line of each file.

Spark's CSV source can skip headers, but it silently drops whitespace-only lines and treats the first
record as the header if line 1 is empty. The text source keeps every line but has no line numbers.
If each task reads at most one split, however, line 1 is the first row of a task that starts at
byte 0, so it can be identified without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from annals.sources.files import FileEntry, Location

# Spark returns URI-encoded file names, where a plus sign is literal and must not decode to a space.
_FILE_ENTRY_EXPR = """struct(
    url_decode(replace(_metadata.file_name, '+', '%2B')) AS name,
    _metadata.file_size AS size,
    unix_millis(_metadata.file_modification_time) AS modified
)"""
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33
_FILE_OPEN_COST_BYTES = 2**36


class LineReader:
    """Reads each ``line`` of a folder's files with its file ``entry``, using one split per task.

    File splits depend on the config of the session that reads them. The reader uses a dedicated
    session whose file open cost is at least a full split, so splits are never packed together.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._settings = folder.spark._jsparkSession.sessionState().conf()
        self._session = folder.spark.newSession()
        for key, value in folder.spark.conf.getAll.items():
            if not key.startswith("spark.") or self._session.conf.isModifiable(key):
                self._session.conf.set(key, value)
        self._session.conf.set("spark.sql.files.openCostInBytes", _FILE_OPEN_COST_BYTES)
        self._session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)

    def read(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read the lines of the given files into a DataFrame bound to the folder's session."""
        spark = self._folder.spark
        bytes_per_core = (
            sum(file.size for file in files) // spark.sparkContext.defaultParallelism
        )
        self._split_at(max(bytes_per_core, self._settings.filesOpenCostInBytes()))
        lines = _with_file_metadata(
            self._session.read.text([str(self._folder / file.name) for file in files])
        )
        return spark.range(0).to(lines.schema.toNullable()).limit(0).unionByName(lines)

    def stream(self, **options: str) -> DataFrame:
        """Stream the lines of incoming files, passing ``options`` to the streaming source."""
        self._split_at(self._settings.filesMaxPartitionBytes())
        return _with_file_metadata(
            self._session.readStream.options(**options).text(str(self._folder))
        )

    def _split_at(self, size: int) -> None:
        size = min(size, self._settings.filesMaxPartitionBytes(), _FILE_OPEN_COST_BYTES)
        self._session.conf.set("spark.sql.files.maxPartitionBytes", size)


def with_first_line_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_first``. Requires unmodified ``LineReader`` output, or a micro-batch of it."""
    is_task_start = monotonically_increasing_id() % 2**_ROW_BITS == 0
    return lines.select(
        "entry", "line", (is_task_start & col("opens_file")).alias("is_first")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{_FILE_ENTRY_EXPR} AS entry",
        "value AS line",
        "_metadata.file_block_start = 0 AS opens_file",
    )
