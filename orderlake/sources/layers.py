"""The layer store: tables kept as Parquet under ``<root>/<layer>/<name>``.

Writes replace a table rather than appending, so running a job again never doubles its rows. A
table laid out by month can be replaced one month at a time.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import conform

LAYERS = ("bronze", "silver", "gold", "reports")
# Ids are mostly hexadecimal digits, which this codec stores in little more than half their length.
COMPRESSION = "zstd"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def scratch_root(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder under the session's shared checkpoint folder (``spark.checkpoint.dir``).

    Every executor must see the folder, so on a cluster the session has to name a shared
    location. Only a local-mode session without the setting gets a private temporary folder,
    which then becomes its checkpoint folder as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/orderlake-{purpose}-{uuid.uuid4().hex}"


def in_partition(partition: dict[str, int | None]) -> Column:
    """Whether a row has exactly these partition values, NULL included."""
    return reduce(and_, [F.col(c).isNull() if v is None else F.col(c) == v for c, v in partition.items()])


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows stored under ``path``, or none where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class LayerStore:
    """Named tables of the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        gather: bool = True,
    ) -> None:
        """Store ``df`` as ``layer.name``, replacing whatever was stored there before.

        Partitioned tables are first rebalanced on the partition columns: rows of one month are
        clustered into few tasks, so a month folder gets few files rather than one per task, while
        adaptive execution still splits a month too large for one task by size. With few partitions, where
        each task can write a file in each, ``gather=False`` saves moving the rows for it.
        """
        writer_df = df.hint("rebalance", *partition_by) if partition_by and gather else df
        writer = writer_df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))

    def replace_partition(self, df: DataFrame, layer: str, name: str, partition: dict[str, int | None]) -> None:
        """Replace one partition by the rows of ``df`` that belong to it; other partitions stay.

        Where ``df`` has no such rows, the partition is empty afterwards.
        """
        folder = "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in partition.items())
        rows = df.where(in_partition(partition)).drop(*partition)
        rows.hint("rebalance").write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.path(layer, name)}/{folder}")

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Scan ``layer.name``; with ``schema``, restore its column order and types.

        Partition columns come back last from a partitioned scan, and their types would otherwise
        be inferred from folder names; giving the schema keeps both exact.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(layer, name))
        return conform(df, schema) if schema is not None else df
