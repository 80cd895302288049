"""Reconstruct text files from a table with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(
    lines: DataFrame, path: str, text_col: str, order: str | None = None
) -> None:
    """Write ``text_col`` to a new directory, one line per row.

    If ``order`` is given, reading the files in filename order yields lines sorted by that column.
    """
    (lines.orderBy(order) if order else lines).select(text_col).write.text(path)


def write_partitioned_files(
    lines: DataFrame, path: str, text_col: str, order: str, folder: str
) -> None:
    """Write text partitioned by ``folder``, with one file per partition sorted by ``order``."""
    sorted_df = (
        lines.repartition(folder)
        .sortWithinPartitions(folder, order)
        .select(folder, text_col)
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(folder).text(path)
