"""Readers for the stored Parquet tables, under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.sources.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and cast it to the declared schema.

    Columns are selected by name, so extra stored columns are ignored and the
    scan reads only what later steps use (column pruning reaches the Parquet
    reader). A column absent from the file comes out null.
    """
    schema = TABLES[name]
    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    present = set(raw.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_logs")


def league_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_stats")


def stat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_pages")


def name_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_overrides")


def rulebooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rulebooks")
