"""Streaming reads of staging feeds landing as files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerhouse.schemas import STAGING


def feed_stream(
    spark: SparkSession,
    folder: str,
    feed: str,
    file_glob: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream of a feed's files in ``folder`` under its declared schema.

    ``file_glob`` picks the feed's files by name (all files when None). Files
    are taken in arrival order, all new ones at once or ``max_files_per_batch``
    at a time; which files were read is kept in the query's checkpoint, so a
    restart continues where the last committed batch ended.
    """
    reader = spark.readStream.schema(STAGING[feed])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def feed_files(source_dir: str, feed: str) -> str:
    """A path to stream ``feed`` from, be its table one file or a folder of parts.

    Spark streams folders and patterns, not single files; this pattern
    matches the table's own name only.
    """
    return f"{source_dir.rstrip('/')}/{feed}.parque[t]"


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
