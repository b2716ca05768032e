"""Licences of documents, by looking up digests of their texts in canonical form.

A text is brought to a canonical form that ignores case, punctuation, white space, copyright lines and
spellings that mean the same. Its digest is then joined to the digests of known licences. Looked up are
the entire text of a document and, as texts of their own, its lines, where notices stand. Everything
is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.licence_texts import KNOWN, KNOWN_DIGESTS
from orderlake.llm.stored import read_table

#: Known digests sent to every executor at most; with more of them the join is left to Spark.
BROADCAST_DIGESTS = 100_000
#: A line that only says whose the work is, also inside a comment of program text.
COPYRIGHT_LINE = r"(?im)^[ \t\r\f#*/;%!-]*(?:copyright|\(c\)|©|all rights reserved)[^\n]*$"
#: Other spellings of the same words, in canonical text.
SAME_WORDS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "http www": "https www",
}


def canonical(text: Column) -> Column:
    """The text without case, punctuation, copyright lines and differences of spelling."""
    lowered = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    words = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SAME_WORDS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.trim(words)


def known_digests(known: DataFrame) -> DataFrame:
    """Distinct ``digest`` and ``licence`` of a table of ``licence`` and ``text``.

    Empty texts are left out. Of licences with the same canonical text, the first by name stays.
    """
    words = canonical(F.col("text"))
    texts = known.select("licence", words.alias("words")).where("words != '' and licence is not null")
    return texts.groupBy(F.md5("words").alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: the licence its text is, and those its lines name.

    Returns ``doc_id``, ``licence`` (null unless the entire text is a known one), ``notices`` (sorted
    licences of its lines) and ``n_lines`` (lines that name one). ``known`` has ``licence`` and
    ``text`` and stands for the common open licences if left out. Null and empty texts have none;
    rows that share id and text get equal results.
    """
    spark = docs.sparkSession
    if known is None:
        digests = known_digests(spark.createDataFrame(KNOWN, "licence string, text string")).unionByName(
            spark.createDataFrame(KNOWN_DIGESTS, "licence string, digest string")
        )
    else:
        digests = known_digests(known)
    if digests.count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Part 0 is the entire text, the others are its lines.
    parts = docs.select(
        "doc_id",
        "text_key",
        F.posexplode(F.concat(F.array("text"), F.split("text", r"\n"))).alias("part", "content"),
    )
    whole = F.col("part") == 0
    found = (
        parts.dropna(subset=["content"])
        .withColumn("digest", F.md5(canonical(F.col("content"))))
        .join(digests, "digest")
        # Repeated rows count once: a part of a text has one place.
        .groupBy("doc_id", "text_key", "part")
        .agg(F.first("licence").alias("licence"))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(
            F.max(F.when(whole, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~whole, F.col("licence")))).alias("notices"),
            F.count(F.when(~whole, 1)).alias("n_lines"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return (
        docs.select("doc_id", "text_key")
        .join(found, same, "left")
        .select(
            "doc_id",
            "licence",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(read_table(spark, source_dir, "documents"))
