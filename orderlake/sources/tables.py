"""Raw tables stored as Parquet, one ``<name>.parquet`` per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import RAW_SCHEMAS, RAW_TABLES, conform


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table and give it exactly its declared column order and types.

    Only the declared columns are selected, so column pruning and filter pushdown still reach the
    Parquet scan of every query built on top.
    """
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name])


def read_raw_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Scan several raw tables; lazy, so unused tables cost nothing."""
    return {name: read_raw_table(spark, source_dir, name) for name in names}
