"""Saving result tables to files, one folder per table, with a manifest of what was written."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _flat(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays or structs; such columns are written as JSON text."""
    cols = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        cols.append(F.to_json(F.col(field.name)).alias(field.name) if kind in ("array", "struct", "map") else F.col(field.name))
    return df.select(*cols)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Writes every table under ``root/<name>`` and returns the manifest (table, format, path, rows).

    Each table is written once; the manifest's row counts are read back from
    the written files, so they describe what is on disk.
    """
    written = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if fmt == "csv":
            _flat(df).write.mode("overwrite").option("header", True).csv(path)
            back = spark.read.option("header", True).csv(path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
            back = spark.read.format(fmt).load(path)
        written.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "rows"
            )
        )
    if not written:
        return spark.createDataFrame([], "table_name string, format string, path string, rows bigint")
    return reduce(DataFrame.unionByName, written)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, folder: str) -> None:
    """Makes result tables readable as ``database.name``, in place of those published there before.

    The data goes to a new folder under ``folder``.  Only when all of it is written do
    the names, which are views, turn to it, so readers never meet a half-written
    table and a refresh that stops midway changes nothing.  Files of earlier refreshes
    stay, since somebody may still be reading them.
    """
    root = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{root}/{name}`")
