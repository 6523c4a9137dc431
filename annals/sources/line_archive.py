"""Restore delivered files from an archive with one row per line."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, expr, lit, row_number, when

from annals.sources.deliveries import Landing, piece_name
from annals.sources.files import unique_name


def restore_files(
    lines: DataFrame, landing: Landing, first_chunk_size: int = 4096
) -> None:
    """Write the deliveries in ``lines`` (``file_name``, ``line_no``, ``line``) to a landing folder.

    A file longer than ``first_chunk_size`` lines is split into chunks, which ``landing`` reads under
    the original file name. Chunk count and size both grow with the square root of the line count,
    which limits both the data written per task and the number of renames. If a file's line 1 is
    missing, the standard header is prepended so that the first record is not read as the header.
    """
    is_delivery = landing.format.run_date_column(col("file_name")).isNotNull()
    is_first = (
        row_number().over(Window.partitionBy("file_name", "piece").orderBy("line_no"))
        == 1
    )
    with_header = concat_ws("", lit(landing.format.header + "\n"), "line")
    lacks_header = is_first & expr("piece = 0 AND line_no > 1")
    text = when(lacks_header, with_header).otherwise(col("line"))

    staging_dir = landing.folder / unique_name("_unpacking")
    (
        lines.filter(is_delivery & (col("line_no") >= 1))
        .withColumn("piece", expr(f"floor(sqrt((line_no - 1) / {first_chunk_size}))"))
        .select("file_name", "piece", text.alias("text"))
        .write.partitionBy("file_name", "piece")
        .option("maxRecordsPerFile", 0)
        .text(str(staging_dir), compression="none")
    )
    for file_dir in staging_dir.names():
        file_name = unquote(file_dir.removeprefix("file_name="))
        for chunk_dir in (staging_dir / file_dir).names():
            target_name = piece_name(file_name, int(chunk_dir.removeprefix("piece=")))
            (part_file,) = (staging_dir / file_dir / chunk_dir).names()
            (staging_dir / file_dir / chunk_dir / part_file).move_to(
                landing.folder / target_name
            )
    staging_dir.remove()
