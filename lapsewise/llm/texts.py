"""Word splitting and reading helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a data folder on any file system that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, that is its runs of anything but ASCII white space; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS, -1), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))
