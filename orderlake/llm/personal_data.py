"""Personal identifiers in texts, by strict patterns and by the contexts those patterns reveal.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These seed a graph
of contexts (the word before an identifier) and values. Rounds of scoring pass confidence from values
to the contexts they stand in and on to other values there, so that a context that nearly always
introduces, say, phone numbers also reveals those that the strict pattern misses. Everything is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import read_table, stored

KINDS = ("email", "ip", "card", "phone")

#: Patterns of whole identifiers. Possessive quantifiers and the look-behinds keep the time linear in
#: the text's length; they don't change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match anywhere.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: White space, spelled out: the pattern below is many times faster so than with its short form.
SPACE = r" \t\n\x0B\f\r"
#: What may join two groups of digits in one number.
JOINT = r"(?:[ .-]|[ .-]?\(|\)[ .-]?)"
#: A word with a digit or an at sign: what else may be an identifier. A number goes on over all groups of
#: digits that follow.
CANDIDATE = (
    rf"(?<![^{SPACE}])[^{SPACE}0-9@]*+"
    rf"(?:(?<!\p{{L}})[0-9]++(?:{JOINT}[0-9]++(?!\p{{L}}))*+|[0-9@])[^{SPACE}]*+"
)

PART_UP_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VALID_IP = rf"^{PART_UP_TO_255}(?:\.{PART_UP_TO_255}){{3}}$"

#: Rounds in which confidence passes from values to contexts and back.
ROUNDS = 3
#: Distinct confirmed values that a context must introduce, and their share of all values there.
CONTEXT_VALUES = 5
CONTEXT_SHARE = 0.8
#: Characters kept from before an identifier, for its context.
CONTEXT_CHARS = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(VALID_IP),
    "card": lambda match: F.when(
        F.length(digits(match)).between(13, 19), passes_luhn(digits(match))
    ).otherwise(False),
    "phone": lambda match: F.length(digits(match)).between(9, 15),
}
#: A number that begins like this is a date.
DATE = r"^\D*(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2}(?![0-9])|^\D*[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"


def number_of(value: Column, fewest: int, most: int) -> Column:
    """Whether a value is a number of so many digits, and neither a date nor partly a word."""
    return F.length(digits(value)).between(fewest, most) & ~value.rlike(r"\p{L}") & ~value.rlike(DATE)


#: What a word in a telling context must look like, as the strict patterns' own finds do. A context alone says
#: little: "phone" comes before models, years and opening hours too.
RESEMBLES: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: value.rlike(r"^[^@]++@[^@]++$"),
    "ip": lambda value: value.rlike(r"^[^\p{L}\p{N}]*[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,7}$"),
    "card": lambda value: number_of(value, 13, 19),
    "phone": lambda value: number_of(value, 9, 15),
}


def pieces_of(text: Column, kind: str) -> Column:
    """Each match of a kind's pattern, leftmost and not overlapping, with the text before it.

    The texts between matches are measured rather than kept; ``number`` orders the matches.
    """
    pattern = PATTERNS.get(kind, CANDIDATE)
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.split(text, pattern).alias("gap"),
    )

    def measured(piece: Column, number: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            number.alias("number"),
            piece["match"].alias("match"),
            F.length(piece["gap"]).alias("gap"),
            F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    found = F.filter(F.transform(pieces, measured), lambda piece: piece["match"].isNotNull())
    none = F.array().cast(
        "array<struct<kind:string,number:int,match:string,gap:int,before:string>>"
    )
    return F.when(text.contains(HINTS.get(kind, "")), found).otherwise(none)


def context_of(before: Column) -> Column:
    """The last word before an identifier in lower case, without punctuation; null if none."""
    word = F.regexp_extract(F.lower(before), r"(?<!\S)(\S++)\s*+$", 1)
    return F.nullif(F.regexp_replace(word, r"[^\p{L}\p{N}]", ""), F.lit(""))


def confident_contexts(mentions: DataFrame) -> DataFrame:
    """``context``, ``kind`` and ``share`` of the contexts that introduce one kind of identifier.

    ``mentions`` has ``context``, ``value`` and ``kind``, null for what is yet unknown.
    """
    edges = stored(
        mentions.where("context is not null").groupBy("context", "value").agg(F.max("kind").alias("kind")),
        "context-values",
    )
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    known = edges.where("kind is not null").select("value", "kind").distinct()
    scores = known.withColumn("score", F.lit(1.0))
    contexts = None
    for turn in range(ROUNDS):
        sums = (
            edges.select("context", "value")
            .join(scores, "value")
            .groupBy("context", "kind")
            .agg(F.sum("score").alias("score"), F.count(F.when(F.col("score") > 0.5, 1)).alias("sure"))
        )
        contexts = stored(
            sums.join(sizes, "context")
            .withColumn("share", F.col("score") / F.col("values"))
            .where((F.col("share") >= CONTEXT_SHARE) & (F.col("sure") >= CONTEXT_VALUES))
            .select("context", "kind", "share"),
            f"contexts-{turn}",
        )
        if turn < ROUNDS - 1:
            # A value is as sure as its contexts together make it; confirmed values stay at 1.
            doubt = F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6))))
            learned = (
                edges.where("kind is null")
                .select("context", "value")
                .join(contexts, "context")
                .groupBy("value", "kind")
                .agg((1 - F.exp(doubt)).alias("score"))
            )
            scores = known.withColumn("score", F.lit(1.0)).unionByName(
                learned.join(known.select("value"), "value", "left_anti")
            )
    return contexts


def find_mentions(docs: DataFrame) -> DataFrame:
    """All strict identifiers and, with a null ``kind``, the other words that may be some.

    Returns ``doc_id``, ``text_key``, ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``value`` and ``context``. Words that overlap a strict identifier are left out, and numbers end before
    one that follows them.
    """
    # Numbered before the pieces are spread over rows, so that a row's pieces share its number.
    numbered = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    all_pieces = F.concat(*(pieces_of(F.col("text"), kind) for kind in (*KINDS, "other")))
    pieces = numbered.select("doc_id", "text_key", "row", F.explode(all_pieces).alias("piece")).select(
        "doc_id", "text_key", "row", "piece.*"
    )
    # The gaps and matches of a kind, laid end to end, make up the text.
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int")
    valid = F.lit(True)
    for kind, check in VALID.items():
        valid = F.when(F.col("kind") == kind, check(F.col("match"))).otherwise(valid)
    placed = (
        pieces.repartition("row")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
        .where(valid)
        .withColumn("strict", F.col("kind") != "other")
    )
    # Of strict identifiers that begin before a word does, the furthest end; of later ones, the
    # first start.
    forward = Window.partitionBy("row").orderBy("start", F.desc("strict"), "end")
    backward = Window.partitionBy("row").orderBy(F.desc("start"), "strict", F.desc("end"))
    reached = F.max(F.when(F.col("strict"), F.col("end"))).over(forward)
    ahead = F.min(F.when(F.col("strict"), F.col("start"))).over(backward)
    # A number that ran on into a strict identifier ends at the space before it.
    own = F.when(F.col("strict") | (F.coalesce("ahead", F.col("end")) >= F.col("end")), F.col("match")).otherwise(
        F.left("match", F.col("ahead") - F.col("start"))
    )
    overlaps = (F.coalesce("reached", F.lit(0)) > F.col("start")) | (
        (F.length("own") < F.length("match")) & ~F.col("own").endswith(" ")
    )
    # Closing punctuation is no part of a word that may be an identifier.
    value = F.when(F.col("strict"), F.col("match")).otherwise(
        F.regexp_replace("own", r"[^\p{L}\p{N}]++$", "")
    )
    return (
        placed.withColumn("reached", reached)
        .withColumn("ahead", ahead)
        .withColumn("own", own)
        .where(F.col("strict") | ~overlaps)
        .select(
            "doc_id",
            "text_key",
            F.when(F.col("strict"), F.col("kind")).alias("kind"),
            "start",
            (F.col("start") + F.length(value)).alias("end"),
            value.alias("value"),
            context_of(F.col("before")).alias("context"),
        )
    )


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Personal identifiers of every document with any (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``text_key`` (a checksum that tells apart rows sharing an id), ``strict`` and
    ``revealed``: the spans (kind, start, end) of the strict patterns and those that contexts
    revealed besides, each sorted. No revealed span overlaps a strict one. A null text has none, and
    rows that share id and text are one document.
    """
    mentions = stored(find_mentions(docs), "identifier-mentions")
    contexts = confident_contexts(mentions)
    kinds = contexts.groupBy("context").agg(F.max_by("kind", "share").alias("revealed"))
    resembles = F.lit(False)
    for kind, check in RESEMBLES.items():
        resembles = F.when(F.col("revealed") == kind, check(F.col("value"))).otherwise(resembles)
    revealed = (
        mentions.where("kind is null and value != '' and context is not null")
        .join(kinds, "context")
        .where(resembles)
        .select("doc_id", "text_key", "revealed", "start", "end")
    )
    strict = mentions.where("kind is not null").select(
        "doc_id", "text_key", "kind", F.lit(None).cast("string").alias("revealed"), "start", "end"
    )
    spans = strict.unionByName(revealed, allowMissingColumns=True)

    def sorted_spans(kind: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col(kind).isNotNull(), F.struct(F.col(kind).alias("kind"), "start", "end")))
        )

    return spans.groupBy("doc_id", "text_key").agg(
        sorted_spans("kind").alias("strict"), sorted_spans("revealed").alias("revealed")
    )


def with_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``strict`` and ``revealed`` spans, empty where a document has none."""
    found = find_identifiers(docs).withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.xxhash64("text") == F.col("found_key")
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return docs.drop("strict", "revealed", "found_id", "found_key").join(found, same, "left").select(
        *(docs[c] for c in docs.columns if c not in ("strict", "revealed", "found_id", "found_key")),
        F.coalesce("strict", none).alias("strict"),
        F.coalesce("revealed", none).alias("revealed"),
    )


def listed(spans: Column) -> Column:
    """Sorted spans as ``kind:start:end`` joined by commas, kinds in the order of ``KINDS``."""
    order = [
        F.transform(
            F.filter(spans, of_kind(kind)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        for kind in KINDS
    ]
    return F.array_join(F.concat(*order), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def joined_spans(found: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans``: all spans of :func:`find_identifiers`, those that overlap as one.

    The first kind stays. ``spans`` are sorted and have ``start``, ``end`` and ``kind``.
    """
    key = ["doc_id", "text_key"]
    in_order = Window.partitionBy(*key).orderBy("start", "end", "kind")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.select(*key, F.inline(F.concat("strict", "revealed")))
        .withColumn("apart", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
        .withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*key, "number")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("kind", F.struct("start", "end", "kind")).alias("kind"),
        )
        .groupBy(*key)
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span of :func:`joined_spans` replaced by its kind; null stays null."""
    before = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    after = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kinds = F.concat(F.transform(spans, lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">"))), F.array(F.lit("")))
    pieces = F.transform(
        F.arrays_zip(before.alias("from"), after.alias("to"), kinds.alias("kind")),
        lambda p: F.concat(F.substring(text, p["from"] + 1, p["to"] - p["from"]), p["kind"]),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(pieces, ""))


def redacted_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind in place of each identifier in ``text``; all other columns stay, whatever their names."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    found = joined_spans(find_identifiers(docs)).withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("spans")))
    return rows.join(found, same, "left").select(
        *[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers in all documents: counts, a digest of the strict spans, and all spans."""
    found = with_identifiers(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(
            F.size(F.filter("strict", of_kind(kind))).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("strict", "revealed"))).alias("spans"),
    )
