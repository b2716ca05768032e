"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the stage before kept. Its
result is stored before the next stage reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, near_duplicates, packing, personal_data, quality
from orderlake.llm.stored import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, source_dir, "labels").where(~quality.held_out())
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    scored = quality.score(rows, quality.fit_on_labels(docs, labels))
    return scored.where(F.col("score") >= quality.GOOD_SCORE).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the least id, then the least checksum.

    Rows with equal id and text are one document, as are rows without an id whose texts are equal.
    """
    # A document's own columns stay in one struct, so none of their names can clash.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("row"))
    repeated = stored(keyed.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-rows")
    if not repeated.isEmpty():
        # Only rows that occur again are moved.
        once = keyed.join(repeated, "row_key").groupBy("row_key").agg(F.min("row").alias("row"))
        keyed = keyed.join(repeated, "row_key", "left_anti").unionByName(once)
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    members = stored(
        groups.where("component_id is not null")
        .select(F.col("doc_id").alias("row_key"), "component_id")
        .join(keyed.select("row_key", "row.doc_id"), "row_key"),
        "near-duplicates",
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    firsts = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    # Looked up by its own key, so a large group is spread over all tasks.
    others = members.join(firsts, "row_key", "left_anti").select("row_key")
    return keyed.join(others, "row_key", "left_anti").select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a good part of."""
    report = decontamination.contamination_report(docs, read_table(spark, source_dir, "benchmark"))
    found = report.where("contaminated").select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")
    )
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (
        F.xxhash64(docs["text"]) == found["found_key"]
    )
    return docs.join(found, same, "left_anti")


def redact_identifiers(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind in place of each personal identifier, and count the characters anew."""
    redacted = personal_data.redacted_texts(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of equal length."""
    return packing.pack(packing.encode_pieces(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_uncontaminated),
    ("personal data", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
