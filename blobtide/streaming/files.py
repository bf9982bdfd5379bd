"""File-based stream sources over landing folders of Parquet files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder, or one file).

    The schema is taken from the files present.  A single file is read
    through a one-file pattern with its folder as the base path, since the
    file source streams folders.
    """
    local = path.removeprefix("file:")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(local):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    pattern = glob.escape(name[:-1]) + f"[{name[-1]}]"
    return reader.option("basePath", folder).parquet(os.path.join(folder, pattern))
