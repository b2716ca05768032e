"""Documents of several sources mixed to target weights by Pareto order sampling.

A source's target is some whole copies of it plus a part. Every document is taken as many times as there are whole
copies, and the part is filled by a sample of fixed size. For that, each document gets a random number and an
inclusion probability, and documents are ranked by the odds of the one divided by the odds of the other; the first
ones that fit are taken. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.numbering import numbered
from orderlake.llm.stored import read_table, stored

#: Shares of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_COPIES = 3
#: Ranks are whole numbers below 2 to this power.
RANK_BITS = 52
#: Documents of a source around the end of its sample that are fitted in one by one.
POOL_DOCUMENTS = 1000
#: A source's ranks are counted in at most 2 to this power cells at once.
CELL_BITS = 12
#: Sources whose targets are sent to every executor at most; with more of them, joins are left to Spark.
BROADCAST_SOURCES = 100_000
#: White space of ASCII stands between words.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def beside(per_source: DataFrame) -> DataFrame:
    """Mark a stored table of a row for each source for joins that leave a large source's documents where they are."""
    few = per_source.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(per_source) if few else per_source


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (0 for null) and ``ticket``, a hash that stands in for chance."""
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")).cast("bigint")
    ticket = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    return docs.select("doc_id", "source", size.alias("size"), ticket.alias("ticket"))


def with_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``number`` (in the order of names, null last) and ``target`` to ``source`` and ``source_size``.

    The targets share the sum of all sizes by weight. None is above ``most`` times its source's size; what that
    leaves over goes to the others by weight, until none is above.
    """
    order = [F.col("source").asc_nulls_last()]
    shares = numbered(sources.withColumn("_all", F.lit(0)), "_all", order).select(
        "source",
        "source_size",
        F.col("position").alias("number"),
        F.get(F.lit(list(weights)), (F.col("position") % len(weights)).cast("int")).alias("weight"),
    )
    shares = stored(shares, "source-weights")
    ceiling = most * F.col("source_size")
    total, free = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total / free if free else 0.0), None
    while level != before:
        capped = F.col("weight") * level >= ceiling
        fixed, free = shares.agg(
            F.sum(F.when(capped, ceiling).otherwise(0)), F.sum(F.when(capped, 0).otherwise(F.col("weight")))
        ).first()
        before, level = level, ((total - fixed) / free if free else level)
    return shares.withColumn("target", F.least(F.col("weight") * level, ceiling.cast("double"))).drop("weight")


def pareto_rank(ticket: Column, chance: Column) -> Column:
    """The odds of the ticket's random number over the odds of ``chance``, as a whole number in the same order.

    A sample of the expected size ends near half of all numbers, whatever the chance.
    """
    scale = float(1 << RANK_BITS)
    random = (ticket.bitwiseAND(F.lit((1 << RANK_BITS) - 1)) + 0.5) / scale
    ratio = random / (1 - random) * (1 - chance) / chance
    return F.floor(ratio / (1 + ratio) * scale).cast("bigint")


def _sample_ends(ranked: DataFrame, sources: DataFrame, pool: int) -> DataFrame:
    """Per source: documents ranked below ``low`` are in, those from ``low`` in ``bits`` bits are fitted in.

    ``left`` words remain for them. Ranks are counted in cells, and the cell in which the sample is full is cut
    into cells again, until it holds at most ``pool`` documents.
    """
    ends = sources.select(
        "number",
        F.lit(0).cast("bigint").alias("low"),
        F.lit(RANK_BITS).alias("bits"),
        F.col("rest").alias("left"),
        F.col("fitting").alias("documents"),
    )
    while True:
        ends = stored(ends, "sample-ends")
        open_ = (F.col("documents") > pool) & (F.col("bits") > 0)
        if ends.where(open_).isEmpty():
            return ends
        cell_bits = F.least(F.ceil(F.log2(F.col("documents") / pool)).cast("int"), F.lit(CELL_BITS), F.col("bits"))
        wide = ends.where(open_).withColumn("cell_bits", F.col("bits") - cell_bits)
        cell = F.call_function("shiftright", F.col("rank") - F.col("low"), F.col("cell_bits"))
        inside = F.call_function("shiftright", F.col("rank") - F.col("low"), F.col("bits")) == 0
        cells = (
            ranked.join(beside(wide.drop("documents")), "number")
            .where((F.col("rank") >= F.col("low")) & inside)
            .groupBy("number", "low", "cell_bits", "left", cell.alias("cell"))
            .agg(F.sum("words").alias("words"), F.count("*").alias("documents"))
        )
        before = F.sum("words").over(Window.partitionBy("number").orderBy("cell")) - F.col("words")
        cut = (
            cells.withColumn("before", before)
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
            .select(
                "number",
                (F.col("low") + F.call_function("shiftleft", F.col("cell"), F.col("cell_bits"))).alias("low"),
                F.col("cell_bits").alias("bits"),
                (F.col("left") - F.col("before")).alias("left"),
                "documents",
            )
        )
        ends = ends.where(~open_).unionByName(cut)


def part_samples(units: DataFrame, sources: DataFrame, pool: int = POOL_DOCUMENTS) -> DataFrame:
    """The units of each source (``number``, ``ticket``) that together come nearest to its ``rest`` of words.

    ``units`` has distinct ``number`` and ``ticket`` with ``words``. Larger units than the rest have no chance, all
    others the same one. After the ranked ones, one more is taken if that leaves the source nearer to its rest.
    """
    candidates = units.join(beside(sources.where("rest > 0").select("number", "rest")), "number")
    fitting = (
        candidates.where(F.col("words") <= F.col("rest"))
        .groupBy("number", "rest")
        .agg(F.sum("words").alias("fitting_words"), F.count("*").alias("fitting"))
    )
    fitting = stored(fitting, "sample-sizes")
    chance = F.col("rest") / F.col("fitting_words")
    sampled = fitting.where(F.col("fitting_words") > F.col("rest"))
    ranked = (
        units.join(beside(sampled.withColumn("chance", chance)), "number")
        .where(F.col("words") <= F.col("rest"))
        .select("number", "ticket", "words", pareto_rank(F.col("ticket"), F.col("chance")).alias("rank"))
    )
    ranked = stored(ranked, "ranked-documents")
    ends = _sample_ends(ranked, sampled, pool)
    near_end = ranked.join(beside(ends), "number").where(F.col("rank") >= F.col("low"))
    near_end = near_end.where(F.call_function("shiftright", F.col("rank") - F.col("low"), F.col("bits")) == 0)

    def fit_in(state: Column, unit: Column) -> Column:
        fuller = F.struct(
            (state["left"] - unit["words"]).alias("left"),
            F.array_append(state["tickets"], unit["ticket"]).alias("tickets"),
        )
        return F.when(unit["words"] <= state["left"], fuller).otherwise(state)

    start = F.struct("left", F.array().cast("array<bigint>").alias("tickets"))
    fitted = near_end.groupBy("number", "left").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ticket", "words"))).alias("pool")
    )
    fitted = stored(fitted.select("number", F.aggregate("pool", start, fit_in).alias("end")), "fitted-documents")
    taken = (
        ranked.join(beside(ends.select("number", "low")), "number")
        .where(F.col("rank") < F.col("low"))
        .select("number", "ticket")
        .unionByName(fitted.select("number", F.explode("end.tickets").alias("ticket")))
        .unionByName(
            candidates.join(beside(fitting.where(F.col("fitting_words") <= F.col("rest")).select("number")), "number")
            .where(F.col("words") <= F.col("rest"))
            .select("number", "ticket")
        )
    )
    taken = stored(taken, "sampled-documents")
    short = (
        sources.where("rest > 0")
        .join(units.join(taken, ["number", "ticket"]).groupBy("number").agg(F.sum("words").alias("had")), "number", "left")
        .select("number", (F.col("rest") - F.coalesce("had", F.lit(0))).alias("left"))
    )
    one_more = (
        units.join(beside(stored(short.where("left > 0"), "unfilled-sources")), "number")
        .where(F.col("words") < 2 * F.col("left"))
        .join(taken, ["number", "ticket"], "left_anti")
        .groupBy("number")
        .agg(F.min_by("ticket", F.struct(F.abs(F.col("left") - F.col("words")), "ticket")).alias("ticket"))
    )
    return taken.unionByName(one_more)


def mixed(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """How often each document is taken so that each source makes up its share of the words.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns a row for each of its rows:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (words wanted of its source), ``copies`` and
    ``taken`` (words). The same documents and ``seed`` give the same mix. Null sources are one source, the last.
    Null and empty texts have size 0 and take no part. Rows equal in id, source and text are taken together. Few
    or very unequal documents may not add up to the target; no other choice of one more document comes nearer.
    """
    sized = stored(sized_documents(docs, seed), "document-sizes")
    sources = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint")
    sources = stored(sources.withColumn("whole", whole).withColumn("rest", rest), "source-targets")
    named = sources.withColumnRenamed("source", "name")
    placed = stored(
        sized.join(beside(named), F.col("source").eqNullSafe(F.col("name"))).drop("name", "rest"), "placed-documents"
    )
    units = placed.where("size > 0").groupBy("number", "ticket").agg(F.sum("size").alias("words"))
    extra = part_samples(stored(units, "documents-to-sample"), sources).withColumn("extra", F.lit(1))
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return placed.join(extra, ["number", "ticket"], "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: their size, their source's size and target, and the words taken."""
    mix = mixed(read_table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
