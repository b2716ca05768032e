"""Token counts of a corpus, answered for every context limit from one exact length histogram.

Each document is encoded once and only its length is kept. The histogram has one row per length, and
running sums from the longest length down give, for any limit, how many documents exceed it, how
many tokens a cut at the limit leaves, and any quantile of the lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored
from orderlake.llm.tokens import default_tokenizer, encoder, text_blocks

#: Neighbouring lengths whose running sums one task makes; the blocks' totals are added afterwards.
BLOCK_LENGTHS = 1024


def document_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``length`` (bigint) of every row's ``text`` in tokens; null and empty texts have 0."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                yield pa.record_batch([pa.array(encoder(path).lengths(texts))], ["length"])

    return docs.select("text").mapInArrow(count, "length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with sums over the documents at least that long.

    ``lengths`` has a column ``length``; null lengths are left out, other columns are ignored.
    Returns ``length``, ``documents`` and ``tokens`` of that length, ``documents_from`` and
    ``tokens_from`` over that length and all longer ones, and ``tokens_cut``: the corpus's tokens
    if every document were cut at that length. An empty table gives no rows.
    """
    counts = (
        lengths.where("length is not null")
        .groupBy(F.col("length").cast("bigint").alias("length"))
        .agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("block", F.floor(F.col("length") / BLOCK_LENGTHS))
    )
    counts = stored(counts, "length-counts")
    blocks = counts.groupBy("block").agg(
        F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens")
    )
    # One row per block of lengths: bounded by the longest document, not by the corpus.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(later), F.lit(0)).alias("documents_after"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    sums = counts.join(blocks, "block").select(
        "length",
        "documents",
        "tokens",
        (F.sum("documents").over(within) + F.col("documents_after")).alias("documents_from"),
        (F.sum("tokens").over(within) + F.col("tokens_after")).alias("tokens_from"),
        "all_tokens",
    )
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    return sums.withColumn("tokens_cut", cut).drop("all_tokens")


def totals_at(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """For each context limit: ``documents_over`` it and ``tokens_cut``, the tokens a cut leaves."""
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in set(limits)], "context bigint")
    over = F.col("length") > F.col("context")
    # The given limits are few; each row of the histogram counts towards every limit.
    pairs = histogram.withColumn("context", F.explode(F.lit(sorted({int(x) for x in limits}))))
    totals = pairs.groupBy(F.col("context").cast("bigint").alias("context")).agg(
        F.sum(F.when(over, F.col("documents")).otherwise(0)).alias("documents_over"),
        F.sum(F.least("length", "context") * F.col("documents")).alias("tokens_cut"),
    )
    return wanted.join(totals, "context", "left").na.fill(0)


def length_quantiles(histogram: DataFrame, shares: Iterable[float]) -> DataFrame:
    """For each share: the smallest ``length`` that at least that share of documents don't exceed."""
    spark = histogram.sparkSession
    total = histogram.agg(F.max("documents_from").alias("total"))
    up_to = F.col("total") - F.col("documents_from") + F.col("documents")
    wanted = [float(s) for s in shares]
    reached = (
        histogram.join(F.broadcast(total))
        .withColumn("share", F.explode(F.lit(wanted)))
        .where(up_to >= F.ceil(F.col("share") * F.col("total")))
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
    return spark.createDataFrame([(s,) for s in wanted], "share double").join(
        reached, "share", "left"
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The length histogram of all documents, with the sums that answer every context limit."""
    return length_histogram(document_lengths(read_table(spark, source_dir, "documents")))
