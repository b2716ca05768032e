"""Intermediate tables of the corpus operations, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.layers import scratch_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts the lineage and keeps the rows readable after executors are lost; everything read
    from the result sees the same rows, also where their order or split was up to Spark.
    """
    spark = df.sparkSession
    path = scratch_root(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
