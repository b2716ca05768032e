"""CSV exports: read each file with its declared schema, never inferring types.

The exports put a header line first, separate fields by commas, enclose fields that hold commas,
quotes or line breaks in double quotes and double the quotes inside them. A quote that is part of
a value (a quoted id such as ``"ab12"``) therefore survives the load. A line that does not parse
fails the read instead of being dropped or turned into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import RAW_SCHEMAS, RAW_TABLES

# Timestamps in the exports: whole seconds, optionally with a fraction.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Only the review export carries text that spans lines. A multi-line CSV file cannot be split
# across tasks, so this option is switched on for that table alone.
MULTILINE_TABLES = ("order_reviews",)


def read_csv_export(
    spark: SparkSession, path: str, table: str, multiline: bool | None = None
) -> DataFrame:
    """Read one CSV export of raw ``table`` with its declared schema, failing on malformed rows."""
    if multiline is None:
        multiline = table in MULTILINE_TABLES
    return (
        spark.read.schema(RAW_SCHEMAS[table])
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        # With pruning, a malformed line would pass wherever not all columns are read.
        .option("columnPruning", False)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_exports(
    spark: SparkSession, csv_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read ``<csv_dir>/<table>.csv`` for each raw table."""
    return {name: read_csv_export(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name) for name in names}
