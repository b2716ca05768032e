"""The manifest against a tree of digests built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of some nodes, and each one's siblings level by level, as (left, right) strings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, k in zip(paths, range(len(at))):
            run, place = runs[at[k] // 16], at[k] % 16
            path.append(("".join(run[:place]), "".join(run[place + 1 :])))
            at[k] //= 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17}, {"a": 257, "b": 1, "": 4100, None: 2}])
def test_roots_and_paths_equal_a_plain_tree(spark, sizes):
    rows = [(source, i, digest(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "source string, id long, leaf string").withColumn("tree", F.lit(1))
    got = manifest.manifest(leaves, F.col("source"), ["id"]).collect()
    names = sorted(sizes, key=lambda s: (s is not None, s or ""))
    trees = {s: plain_tree([r[2] for r in rows if r[0] == s]) for s in names}
    root, top_paths = plain_tree([trees[s][0] for s in names])
    expected = {
        r[2]: (trees[s][0], root, trees[s][1][r[1]] + top)
        for s, top in zip(names, top_paths)
        for r in rows
        if r[0] == s
    }
    assert {r.leaf: (r.subroot, r.root, [tuple(s) for s in r.path]) for r in got} == expected


def test_only_changed_documents_fail(spark):
    rows = [
        (1, "Ab", "en", "s", 2), (2, "ab", None, "s", 2), (3, None, None, None, None), (None, "Ab", "en", "s", 2),
        (4, "É:1", "fr", "", 3), (5, "", "en", "s", 0), (6, "X" * 100_000, "en", "s", 5), (1, "Ab", "en", "s", 2),
        (1, "Other", "en", "s", 2),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"leaf": F.lit("x"), "total": F.lit(0), "position": F.lit(0)})
    got = manifest.document_manifest(docs, F.lower("text")).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    first = next(r for r in got if r.doc_id == 4)
    assert first.leaf == digest("1:4", "0:", "2:fr", "1:3", "4:É:1")
    assert sorted((r.doc_id or 0) for r in got if not r.verified) == [0, 1, 1, 1, 4, 6]
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert manifest.document_manifest(docs.limit(0), F.col("text")).count() == 0
