"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.groups import with_group_value
from orderlake.llm.stored import stored


def linked_to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """One step that hangs neighbours (``v``) of each node (``u``) on the least node among them.

    With ``larger_only`` the node's larger neighbours move, otherwise the others and the node itself.
    """
    near = with_group_value(pairs, "u", "v", "near", F.min("v"), F.min)
    least = F.least("near", "u").alias("v")
    if larger_only:
        return near.where("v > u").select(F.col("v").alias("u"), least)
    return near.select(F.explode(F.array("u", "v")).alias("u"), least)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for all nodes in ``links``.

    ``links`` has two number columns. Links with a null are left out. The steps alternate until nothing
    moves, a number of rounds that grows with the logarithm of the number of nodes; a node with many
    links is never gathered in one place.
    """
    one, other = links.columns
    edges = stored(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        hung = linked_to_least(both, True).where("u != v").distinct()
        edges = stored(linked_to_least(hung, False).where("u != v").distinct(), "links")
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
