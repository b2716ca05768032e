import time

import numpy as np
import pytest

from orderlake.llm import html_text, nearest
from orderlake.llm.html_blocks import leaf_blocks
from orderlake.llm.nearest import top_k


def test_top_k_equals_brute_force(spark):
    vectors = np.random.default_rng(4).integers(-50, 50, (300, 8)).astype(float)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = top_k(table, table.where("vec_id % 100 = 0"), 7).collect()
    for query in (0, 100, 200):
        scores = vectors @ vectors[query]
        best = [int(i) for i in np.lexsort([np.arange(300), -scores]) if i != query][:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(k, i, scores[i]) for k, i in enumerate(best, 1)]
    assert {r["query_id"] for r in found} == {0, 100, 200}


def test_products_of_large_vectors_are_exact(spark):
    # One outlier among small vectors, and products that differ only beyond the precision of doubles.
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)] + [(100, [2.0**40, 3.0]), (101, [2.0**21, 2.0**40 + 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k(table, table.where("vec_id in (5, 100)"), 45).collect()
    for query in (5, 100):
        own = {i: [int(x) for x in v] for i, v in rows}
        exact = {i: v[0] * own[query][0] + v[1] * own[query][1] for i, v in own.items() if i != query}
        best = sorted(exact, key=lambda i: (-exact[i], i))
        got = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], int(r["score"]) + r["rest"]) for r in got] == [(i, exact[i]) for i in best]


def test_few_candidates_are_evaluated():
    chance = np.random.default_rng(6)
    centres = chance.normal(0, 40, (20, 16))
    vectors = np.concatenate([c + chance.normal(0, 1, (100, 16)) for c in centres])
    ids, pivots = np.arange(len(vectors)), vectors[::63]
    table = nearest.distances(vectors, pivots)
    least = nearest.least_scores(ids, vectors, ids[::7], vectors[::7], 10)
    evaluated = 0
    for start in range(0, len(ids), 500):
        part = slice(start, start + 500)
        for q in range(0, len(ids), 100):
            block = ids[part], vectors[part], table[part]
            found, scores, _, seen = nearest.best_in_block(q, vectors[q], table[q], least[q], block, 10)
            wanted = [i for i in ids[part] if i != q and vectors[i] @ vectors[q] >= least[q]]
            assert set(sorted(wanted, key=lambda i: -vectors[i] @ vectors[q])[:10]) <= {*found.tolist()}
            evaluated += seen
    assert evaluated < 0.5 * len(ids) * 20


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_k(table, table, 3).count() == 0


def test_blocks_of_broken_pages():
    page = "<p>a<b>b</b>&amp; <br>c<script>'<p>x'</script><p>d<!-- <p>e --> f</div><li>g &lt"
    assert [b.text for b in leaf_blocks(page)] == ["ab&", "c", "d f", "g <"]
    assert leaf_blocks(None) == leaf_blocks("") == []


def test_blocks_after_an_unclosed_head():
    start = "<html><head><meta charset=utf-8><title>t</title><template><p>no</p></template>"
    for page in ("<body><p>a</p>b", "<p>a</p>b", "a<p>b", "</head><body>a<p>b"):
        assert [b.text for b in leaf_blocks(start + page)] == ["a", "b"]


def test_blocks_around_self_closed_drawings():
    page = "<div>a<svg width='1'/>b<math />c<svg><title/><path d='x'/>no</svg>d</div>"
    assert [b.text for b in leaf_blocks(page)] == ["a", "b", "c", "d"]


def test_main_text_on_unseen_pages(spark):
    labeller = html_text.trained_labeller()
    wrong = total = 0
    for page, labels in html_text.labelled_pages(200, seed=99):
        found = labeller.label(leaf_blocks(page))
        wrong += sum(a != b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert wrong < 0.02 * total
    pages = spark.createDataFrame([(1, None), (2, "<article><p>One two.</p></article>")], "page_id long, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, labeller).collect()}
    assert texts == {1: "", 2: "One two."}


HEADING = "<h1>A heading</h1>"
STORY = "<p>First words of the story, which go on for a while.</p><p>Second part of it, and then it ends.</p>"
TEXT = "A heading First words of the story, which go on for a while. Second part of it, and then it ends."
MENU = '<ul><li><a href="/">One</a></li><li><a href="/">Two words</a></li><li><a href="/">Three</a></li></ul>'

# Written by hand for this test in the layouts of common page systems, apart from the pages the model learns from.
LAYOUTS = {
    "columns": f'<body><div class="wrapper"><div class="row"><div class="col-8">{HEADING}{STORY}</div></div></div>',
    "names on the body": f'<body class="social-share-enabled ads-on"><main>{HEADING}{STORY}</main></body>',
    "topics": f'<nav>{MENU}</nav><article class="post category-advertisement tag-comment">{HEADING}{STORY}</article>',
    "wiki": '<body class="ltr"><div id="mw-head"><div id="p-personal"><ul><li><a href="/l">Log in</a></li></ul></div>'
    f'</div><div id="content"><h1 id="firstHeading">A heading</h1><div id="bodyContent">{STORY}</div></div>'
    f'<div id="mw-navigation">{MENU}</div><div id="footer"><ul><li>Last edited on 3 May.</li></ul></div></body>',
    "blog": f'<body class="home"><header id="masthead"><a href="/">My site</a></header><main id="main"><article '
    f'class="post-12 type-post hentry"><h1 class="entry-title">A heading</h1><div class="entry-content">{STORY}</div>'
    f'</article><div id="comments"><ol><li class="comment"><p>Nice post, thanks.</p></li></ol></div></main>'
    f'<aside class="widget-area">{MENU}</aside></body>',
    "table": f"<table><tr><td width=120>{MENU}</td><td>{HEADING}{STORY}</td></tr></table>",
    "bare": HEADING + STORY,
}


def test_main_text_in_common_layouts():
    labeller = html_text.trained_labeller()
    assert {name: labeller.main_text(page) for name, page in LAYOUTS.items()} == dict.fromkeys(LAYOUTS, TEXT)
    listing = f"<nav>{MENU}</nav><article>{HEADING}{MENU}</article><footer><p>Imprint</p></footer>"
    assert labeller.main_text(listing) == "A heading One Two words Three"


@pytest.mark.parametrize("part", ['<a "', "<a ", "<a '\"", '<p title="x>', "<script ", "<!-", "<!--", "<a b='c' ", "<"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    leaf_blocks(part * (400_000 // len(part)))
    assert time.process_time() - start < 5


def test_text_after_an_open_quote():
    page = "<p title='a>b'>one</p><p title=\"x>two</p><p>three</p>"
    assert [b.text for b in leaf_blocks(page)] == ["one", "two", "three"]
