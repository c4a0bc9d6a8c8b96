"""Page text, the quality draw and the stages that rest on them, on small made-up rows."""

import numpy as np
import pytest

from syncweave.llm import html_text, quality

PAGES_DDL = "page_id BIGINT, url STRING, html STRING"


def text_of(source):
    return " ".join(t for t, _ in html_text.read_page(source)[1])


@pytest.mark.parametrize(
    "source,want",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>One <b>two</b>three<br>four\n\n five<p>six", "One twothree four five six"),
        ("<article><h1>T</h1><p>a</p><aside>x</aside><div class='ad-box'>buy</div></article><p>outside", "T a"),
        ("<nav>menu</nav><header>top</header><main><header>Head</header><p>b<form>f</form></main><footer>end</footer>", "Head b"),
        ("<p>a<script>var t='</p><p>no';</script>b<style>p{}</style></p><!-- c -->", "ab"),
        ("<article><p>a</p><section id='comments'><article class='comment'>me too</article></section></article>", "a"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a b c d"),
        ("<p title='a > b'>x</p><p hidden>y</p><p aria-hidden='true'>z</p>", "x"),
        ("<div>" * 3000 + "deep", "deep"),
        ("a < b <article", "a < b"),
        ("<div class='has-sidebar'><article><p>a b</p></article><div class='sidebar'>x</div></div>", "a b"),
        ("<div id='page' class='no-comments'><p>a b c</p></div><div class='share'>x</div>", "a b c"),
        ("<form action='/'><div><h1>T</h1><p>a</p></div><form class='search'>x</form></form>", "T a"),
        ("<article class='post related-topic'><p>a b c</p></article><div class='related'><p>x</p></div>", "a b c"),
        ("<article><p>a</p></article><div class='comments'><article class='comment'>long reply</article></div>", "a"),
        ("<div class='banner'><h1>T</h1></div><p>a</p><div class='related'><article>x</article></div>", "T a"),
    ],
)
def test_page_text(source, want):
    assert text_of(source) == want


def test_subtrees_on_most_pages_of_a_host_go(spark):
    page = lambda i, host, extra: (i, f"http://{host}/{i}", f"<div><p>Story number {i}</p>{extra}</div>")
    rows = [page(i, "a.example", "<p>All rights are ours</p>") for i in range(8)]
    rows += [page(i, "b.example", "<p>All rights are ours</p>" if i == 20 else "") for i in range(20, 28)]
    rows += [(50, None, None), (51, "http://a.example/x", ""), (52, "odd url", "<p>kept</p>")]
    rows += [(60 + i, f"http://c.example/{i}", "<article><p>The same story</p></article>") for i in range(9)]
    found = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(rows, PAGES_DDL)).collect()}
    assert [found[i].text for i in range(8)] == [f"Story number {i}" for i in range(8)]
    assert found[20].text == "Story number 20 All rights are ours"
    assert (found[50].text, found[51].text, found[52].text) == ("", "", "kept")
    assert found[60].text == "The same story"
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert html_text.main_text(spark.createDataFrame([], PAGES_DDL)).count() == 0


def test_a_layout_of_few_pages_has_its_own_template(spark):
    """Subtrees are counted against plain counts per host and per section."""
    rows = [(i, f"http://a.example/news/{i}", f"<p>Story {i}</p>") for i in range(40)]
    rows += [(100 + i, f"http://a.example/shop/{i}", f"<p>Thing {i}</p><ul><li>Ships today</ul>{'<p>Rare</p>' * (i < 3)}") for i in range(8)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGES_DDL)).collect()}
    assert found == {i: f"Story {i}" for i in range(40)} | {100 + i: f"Thing {i}{' Rare' * (i < 3)}" for i in range(8)}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: plain, abusive (an invented insult) and junk, a part of them labelled."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1500):
        text = list(rng.choice(words, rng.integers(20, 120)))
        kind = i % 10
        if kind == 0:
            text[:: max(2, len(text) // 6)] = ["zounderkite"] * len(text[:: max(2, len(text) // 6)])
        if kind == 1:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text)))
        if i % 3:
            labels.append((i, int(kind != 1), int(kind == 0)))
    rows += [(5000, None), (5001, ""), (None, "w1 w2")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_clean_documents_are_drawn(labelled):
    docs, labels = labelled
    drawn = [r.doc_id for r in quality.select_documents(docs, labels).collect()]
    assert len(drawn) == len(set(drawn))
    clean = {i for i in range(1500) if i % 10 > 1}
    assert len(clean & set(drawn)) >= 0.98 * len(clean)
    assert len(set(drawn) & (set(range(1500)) - clean)) <= 15
    assert {5000, 5001, None} <= set(drawn)


def test_a_very_long_clean_document_is_drawn(spark):
    """Made-up texts: clean ones have a few words in brackets, junk has most; length alone must not count."""
    rng = np.random.default_rng(7)

    def text(n, share):
        marked = rng.random(n) < share
        return " ".join(f"(({w}))" if m else f"w{w}" for w, m in zip(rng.integers(0, 300, n), marked))

    rows = [(i, text(int(rng.integers(50, 150)), 0.02 if i % 8 else 0.7)) for i in range(1000)]
    rows += [(2000, text(30_000, 0.02)), (2001, text(1_000_000, 0.02)), (2002, text(1_000_000, 0.7))]
    labels = spark.createDataFrame([(i, int(i % 8 > 0), 0) for i in range(1000)], "doc_id long, quality int, toxic int")
    drawn = {r.doc_id for r in quality.select_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert {2000, 2001} <= drawn and 2002 not in drawn


def test_draw_without_labels_or_documents(spark, labelled):
    docs, labels = labelled
    assert quality.select_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.select_documents(docs.limit(0), labels).count() == 0


def test_kth_largest_equals_sorting(spark):
    values = [float(v) for v in np.random.default_rng(0).normal(size=500).round(2)] + [7.0] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 40, 41, 300, 540):
        assert quality.kth_largest(df, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]
