"""A gate before cleaning: raw rows with complete keys and valid references pass, the others are set aside.

Each table is stored in one folder per outcome, so the accepted rows and each kind of rejected ones are read without
touching the rest. Tables come after those they refer to, as a rejected row can't be referred to.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import strip_quotes
from orderlake.operators.quality import REFERENCES
from orderlake.schemas import RAW_KEYS, RAW_SCHEMAS
from orderlake.sources.layers import LayerStore

ORDER = ("shop_customers", "products", "sellers", "shop_orders", "order_items", "order_payments", "order_reviews")
# Copies of one row that are written out at a time.
COPIES = 10_000


def _is_id(column: str) -> bool:
    return column.endswith(("_id", "_zip_code_prefix")) and column != "order_item_id"


def with_outcome(rows: DataFrame, keys: tuple[str, ...], parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with their ``outcome``: 'repeated', 'null_key', 'orphan' or 'accepted', the first that applies.

    ``parents`` has, by column, the distinct clean values that it may refer to. Of rows that are equal but for quotes
    around ids, the first in order of their values isn't repeated.
    """
    columns = rows.columns
    same = [strip_quotes(c) if _is_id(c) else F.col(c) for c in columns]
    one = F.row_number().over(Window.partitionBy(*same).orderBy(F.struct(*columns))) == 1
    # Equal rows are counted first, so the window only sees the few ways in which a row's ids are quoted. All rows then
    # take one path, which moves each of them once a step.
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_first", one)
    unknown = F.lit(False)
    for i, (column, values) in enumerate(parents.items()):
        known = values.select(F.col(values.columns[0]).alias(f"_key{i}"), F.lit(True).alias(f"_known{i}"))
        counted = counted.join(known, strip_quotes(column) == F.col(f"_key{i}"), "left")
        unknown |= F.col(column).isNotNull() & F.col(f"_known{i}").isNull()
    no_key = reduce(or_, [F.col(c).isNull() for c in keys])
    outcome = F.when(no_key, "null_key").when(unknown, "orphan").otherwise("accepted")
    # One copy of the first way of writing a row gets its outcome, all other copies are repeated.
    begins = F.col("_first") & (F.col("_from") == 0)
    now = F.least(F.col("_copies") - F.col("_from"), F.lit(COPIES)).cast("int")
    own = F.when(begins, F.array("_outcome")).otherwise(F.array().cast("array<string>"))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES).cast("bigint"))
    return (
        counted.select(*columns, "_copies", "_first", outcome.alias("_outcome"), F.explode(starts).alias("_from"))
        .select(*columns, F.explode(F.concat(own, F.array_repeat(F.lit("repeated"), now - F.size(own)))).alias("outcome"))
    )


def pass_raw_tables(store: LayerStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Store all raw tables by outcome, values as loaded; rows per table and outcome that occurs."""
    counts = []
    for name in ORDER:
        parents = {
            column: store.read("bronze", parent)
            .where("outcome = 'accepted'")
            .select(strip_quotes(parent_column).alias(parent_column))
            .distinct()
            for child, column, parent, parent_column in REFERENCES
            if child == name
        }
        store.write(with_outcome(raw[name], RAW_KEYS[name], parents), "bronze", name, ("outcome",), gather=False)
        stored = store.read("bronze", name)
        counts.append(
            stored.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "outcome", "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def _outcome_sql(name: str) -> str:
    """Common table expressions that give a table's clean rows their outcome."""
    columns = RAW_SCHEMAS[name].fieldNames()
    clean = ", ".join(f"replace({c}, '\"', '') AS {c}" if _is_id(c) else c for c in columns)
    no_key = " OR ".join(f"{c} IS NULL" for c in RAW_KEYS[name])
    orphan = " OR ".join(
        f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p}_o WHERE outcome = 'accepted'))"
        for child, c, p, pc in REFERENCES
        if child == name
    )
    return f"""{name}_c AS (SELECT {clean} FROM {name}),
{name}_n AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(columns)}) AS copy FROM {name}_c),
{name}_o AS (SELECT *, CASE WHEN copy > 1 THEN 'repeated' WHEN {no_key} THEN 'null_key'
             WHEN {orphan or "false"} THEN 'orphan' ELSE 'accepted' END AS outcome FROM {name}_n)"""


RAW_QUALITY_GATE_SQL = f"""
WITH {", ".join(map(_outcome_sql, ORDER))}
{" UNION ALL ".join(f"SELECT '{n}' AS table_name, outcome, count(*) AS row_count FROM {n}_o GROUP BY 2" for n in ORDER)}
"""
