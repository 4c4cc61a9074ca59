"""Streaming reads of table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder or a glob) with an explicit schema.

    New files that appear under the path are picked up by later micro-batches;
    ``files_per_trigger`` bounds how many a single micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the file ``{data_dir}/{name}.parquet``, usable as a stream source."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"
