"""A manifest of a dataset: one digest for all of it, and for each row a proof that it belongs to it.

Rows are the leaves of a tree of digests, ``FAN_IN`` to a parent. A block of consecutive nodes keeps each level as
one string of hexadecimal digests of equal width. The parent of some nodes is then the digest of a substring, and
a node's siblings are the substrings to its left and right. The blocks' own digests are the nodes of the next round,
until one is left. Each source has a tree, and the sources' digests are the leaves of a last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import null_safe_key
from orderlake.llm.numbering import numbered
from orderlake.llm.stored import read_table, stored

FAN_IN = 16
#: Nodes of a block: two levels are worked out in one round.
BLOCK_NODES = FAN_IN * FAN_IN
#: Characters of a digest.
WIDTH = 64
#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(values: list[Column]) -> Column:
    """Digest of the values' lengths in bytes and the values, so that no two different rows read the same."""

    def entry(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(entry, values)))


def parents(level: Column) -> Column:
    """The next level: the digest of each ``FAN_IN`` nodes, the last ones possibly fewer."""
    run = FAN_IN * WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda i: digest(F.substr(level, i * run + 1, F.lit(run)))), "")


def siblings(level: Column, node: Column) -> Column:
    """What stands left and right of a node (from 0) under the same parent."""
    place = node % FAN_IN
    return F.struct(
        F.substr(level, (node - place) * WIDTH + 1, place * WIDTH).alias("left"),
        F.substr(level, (node + 1) * WIDTH + 1, (FAN_IN - 1 - place) * WIDTH).alias("right"),
    )


def path_in_block(node: Column) -> Column:
    """Siblings of a node of the block at hand on both levels; none where the tree has a single node left."""
    none = F.array().cast("array<struct<left:string,right:string>>")
    return F.concat(
        F.when(F.col("total") > 1, F.array(siblings(F.col("level"), node))).otherwise(none),
        F.when(
            F.col("total") > FAN_IN, F.array(siblings(F.col("parents"), F.floor(node / FAN_IN).cast("int")))
        ).otherwise(none),
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """Blocks of each tree's nodes, given by ``tree``, ``position``, ``total`` and ``node`` (a digest).

    ``level`` and ``parents`` hold the digests, ``top`` that of the whole block, and ``rows`` the ``carried`` columns
    in the nodes' order.
    """
    rows = F.array_sort(F.collect_list(F.struct("position", "node", *carried)))
    level = F.array_join(F.col("rows.node"), "")
    blocks = (
        nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK_NODES).alias("block"))
        .agg(rows.alias("rows"))
        .withColumn("level", level)
        .withColumn("parents", F.when(F.col("total") > 1, parents(F.col("level"))).otherwise(F.col("level")))
        .withColumn("top", F.when(F.col("total") > FAN_IN, parents(F.col("parents"))).otherwise(F.col("parents")))
    )
    kept = F.transform("rows", lambda r: F.struct(r["position"].alias("position"), *[r[c].alias(c) for c in carried]))
    return stored(blocks.withColumn("rows", kept), "manifest-blocks")


def _rounds(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """The blocks of every round, from the leaves up; in the last one each tree has one block."""
    rounds = [_blocks(nodes, *carried)]
    while not rounds[-1].where(F.col("total") > BLOCK_NODES).isEmpty():
        above = rounds[-1].select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("total") / BLOCK_NODES).alias("total"),
            F.col("top").alias("node"),
        )
        rounds.append(_blocks(above))
    return rounds


def _with_paths(rounds: list[DataFrame], top_paths: DataFrame) -> DataFrame:
    """The blocks of the first round with ``above``, the path from each block to the end of its tree's path.

    ``top_paths`` has that end by ``tree``.
    """
    blocks = rounds[-1].join(top_paths.select("tree", F.col("path").alias("above")), "tree")
    for lower in reversed(rounds[:-1]):
        nodes = F.transform(
            "rows",
            lambda r: F.struct(
                r["position"].alias("block"),
                F.concat(path_in_block((r["position"] % BLOCK_NODES).cast("int")), F.col("above")).alias("above"),
            ),
        )
        blocks = lower.join(blocks.select("tree", F.inline(nodes)), ["tree", "block"])
    return blocks


def manifest(leaves: DataFrame, tree: Column, order: list[str], *carried: str) -> DataFrame:
    """Per leaf: its tree's digest ``subroot``, the whole dataset's ``root``, and the ``path`` between leaf and root.

    ``leaves`` has ``leaf``, a digest, and is ordered by ``order`` (null first), then by the leaves themselves;
    ``tree`` names the tree of each, null being one of them and the first. ``carried`` columns are returned too.
    An empty table has an empty manifest.
    """
    keyed = leaves.select(null_safe_key(tree).alias("tree"), *dict.fromkeys([*order, *carried]), F.col("leaf").alias("node"))
    placed = numbered(keyed, "tree", [*map(F.col, order), F.col("node")])
    rounds = _rounds(placed.withColumn("leaf", F.col("node")), "leaf", *carried)
    subroots = rounds[-1].select(F.lit(0).alias("all"), F.col("tree").alias("name"), F.col("top").alias("node"))
    last = _rounds(
        numbered(subroots, "all", [F.col("name")]).withColumnRenamed("all", "tree").withColumn("subroot", F.col("node")),
        "name",
        "subroot",
    )
    root = last[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    trees = _with_paths(last, root).join(last[-1].select("tree", F.col("top").alias("root")), "tree")
    of_trees = trees.select("root", "above", "level", "parents", "total", F.explode("rows").alias("r")).select(
        F.col("r.name").alias("tree"),
        F.col("r.subroot").alias("subroot"),
        "root",
        F.concat(path_in_block((F.col("r.position") % BLOCK_NODES).cast("int")), F.col("above")).alias("path"),
    )
    of_trees = stored(of_trees, "manifest-trees")
    blocks = _with_paths(rounds, of_trees).join(of_trees.select("tree", "subroot", "root"), "tree")
    return blocks.select(
        "subroot", "root", "above", "level", "parents", "total", F.explode("rows").alias("r")
    ).select(
        *[F.col(f"r.{c}").alias(c) for c in ("leaf", *carried)],
        "subroot",
        "root",
        F.concat(path_in_block((F.col("r.position") % BLOCK_NODES).cast("int")), F.col("above")).alias("path"),
    )


def document_manifest(docs: DataFrame, changed_text: Column) -> DataFrame:
    """The manifest of documents, checked against texts that may have changed since.

    Returns per document ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` over all
    siblings on its path, ``folded_root`` that ``changed_text`` gives with these siblings, and ``verified``: whether
    that is the root. Documents are ordered by id, null first. Rows with the same id are ordered by their leaves.
    """

    def leaf(text: Column) -> Column:
        return row_digest([text if c == "text" else F.col(c) for c in COVERED])

    leaves = docs.select(
        "doc_id",
        "source",
        leaf(F.col("text")).alias("leaf"),
        F.when(~changed_text.eqNullSafe(F.col("text")), leaf(changed_text)).alias("changed"),
    )
    # Sorting looks at its input twice; so it never reads the texts again.
    leaves = stored(leaves, "manifest-leaves")
    found = manifest(leaves, F.col("source"), ["doc_id"], "doc_id", "changed")
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, tried on a copy in which every fifth document lost its capitals."""
    docs = read_table(spark, source_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return document_manifest(docs, text)
