"""Text input: files as lines, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving text files as an unbounded stream of lines.

    Unlike a socket, a folder source is parallel and replayable: the
    checkpoint records which files were taken, so a restart neither loses
    nor repeats lines.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)
