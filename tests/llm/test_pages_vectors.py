"""Page text, the web archive and the vector index. All pages and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tagwatch.llm import hnsw, html_text, quality_classifier, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>x</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="page"><article><h1>The &amp; title</h1><p><b>First   paragraph of the story, long enough<br>to count as text.<p>Second&nbsp;one
goes on for a while too.<ul><li>point</ul></article><aside>More to read</aside><section id="comments"><p>Nice read!</p></section></div>
<form><p>Subscribe</p></form><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article_alone():
    assert html_text.extract_text(PAGE) == (
        "The & title\nFirst paragraph of the story, long enough to count as text.\nSecond one goes on for a while too.\npoint")


@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_of_uneven_sections_is_whole(tag):
    sections = [[f"{name}{i} " + "word " * (size // 5) for i in range(8)] for name, size in (("a", 900), ("b", 300), ("c", 300))]
    inner = "".join("<section>" + "".join(f"<p>{p}</p>" for p in s) + "</section>" for s in sections)
    menu = "".join(f"<li><a href={i}>Shop {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{menu}</ul></div><{tag}><h1>The title</h1>{inner}</{tag}><div>All rights reserved by the shop</div></body>"
    assert html_text.extract_text(page).split("\n") == ["The title", *(p.strip() for s in sections for p in s)]


STORY = "".join(f"<p>Paragraph {i} of a story that goes on for quite a while.</p>" for i in range(5))


def test_marked_paragraphs_go_and_an_articles_own_sections_stay():
    page = f"""<div class="page"><article><h1>Title</h1>{STORY}<p class="advert">Buy a new thing today, it is cheap and good!</p>
    <section class="related-work"><p>Others have written about this matter before.</p></section><p class="cookie-notice">We use cookies.</p>
    <div id="search-methods"><p>We looked for words in many books.</p></div><div class="related-posts"><p>Read this next</p></div></article></div>"""
    assert html_text.extract_text(page).split("\n") == [
        "Title", *(f"Paragraph {i} of a story that goes on for quite a while." for i in range(5)),
        "Others have written about this matter before.", "We looked for words in many books."]


def test_a_title_in_the_header_of_the_main_part_stays():
    page = f"<header><p>The site</p></header><main><header><h1>Title</h1></header>{STORY}</main>"
    assert html_text.extract_text(page).startswith("Title\nParagraph 0")


def test_deeply_nested_pages_take_seconds():
    import time

    start = time.process_time()
    text = html_text.extract_text("<div>" * 50_000 + "<p>word <b>of</i> text" * 50_000)
    assert text.count("word of text") == 50_000
    assert time.process_time() - start < 20


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div id="page-header-fixed"', 'div class="comments-open"', "form"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_marked_wrapper_does_not_hide_the_article(wrapper, tag):
    story = "".join(f"<p>Paragraph {i} of a story that goes on for quite a while.</p>" for i in range(5))
    comments = '<div id="comments">' + "<article><p>Nice read, thank you!</p></article>" * 3 + "</div>" if tag != "div" else ""
    page = f'<{wrapper}><div class="menu">Home</div><{tag}>{story}</{tag}>{comments}</{wrapper.split()[0]}>'
    assert html_text.extract_text(page).split("\n") == [f"Paragraph {i} of a story that goes on for quite a while." for i in range(5)]


def test_comments_longer_than_the_article_stay_out():
    page = "<article><p>A short story with a few words.</p></article><div id=comments>" + "<p>I have much more to say about this.</p>" * 20 + "</div>"
    assert html_text.extract_text(page) == "A short story with a few words."


def test_pages_without_text_and_unclosed_pages(spark):
    odd = [None, "", "   ", "plain words", "<p>cut off &am", "<" * 50, "<div>" * 3000 + "deep", "<script>never closed"]
    rows = spark.createDataFrame([(i, None, h) for i, h in enumerate(odd)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(rows).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 6, 7)] == ["", "", "", "plain words", "deep", ""]


def test_archive_gives_back_every_payload(spark, work_dir):
    long, html = "x" * 200, [None, "", "short", "short"]
    bodies = html + [long, long, long, "é" * 60, "é" * 60, "line\r\n\r\nWARC/1.1\r\n"]
    rows = [(9 - i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(bodies)]
    pages = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string")
    warc.write_archive(pages, work_dir + "/archive")
    records = {r["page_id"]: r for r in warc.read_archive(spark, work_dir + "/archive").collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in records.items()} == {i: h or "" for i, _, h in rows}
    kinds = {i: ("revisit" if "WARC-Type: revisit" in r["header"] else "response") for i, r in records.items()}
    assert sorted(i for i, k in kinds.items() if k == "revisit") == [2, 4, 5]
    assert all("\r\nX: y" not in r["header"] for r in records.values())
    stored = spark.read.parquet(work_dir + "/archive/payloads").collect()
    assert len(stored) == len({hashlib.sha256((h or "").encode()).hexdigest() for h in bodies})


def test_neighbours_reach_the_brute_force_result(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 16)).astype(np.float32)
    x[1000:3000] = x[0]  # many equal vectors
    odd = [(7001, None), (7002, [0.0] * 16), (7003, [float("nan")] * 16), (7100, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = hnsw.search(hnsw.index(rows, 10), rows.where("vec_id % 100 = 0"), 10).toPandas()
    assert (found.groupby("query_id")["rank"].max() == 10).all() and found["query_id"].nunique() == 60
    hits = 0
    for q, got in found.groupby("query_id"):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        want = np.lexsort((np.arange(len(x)), d))[:10]
        hits += len(set(want) & set(got["vec_id"]))
    assert hits >= 0.9 * len(found)
    few = rows.where("vec_id IN (0, 5, 100)")
    assert hnsw.search(hnsw.index(few, 10), few, 10).count() == 6
    assert hnsw.search(hnsw.index(rows.limit(0), 10), rows.limit(0), 10).count() == 0


def test_quality_classifier_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    out = quality_classifier.classify_documents(spark, sf_mid).join(labels, "doc_id").where("held_out")
    assert out.where("predicted = quality").count() >= 0.9 * out.count()


def test_quality_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "a b", "en", "s", 3)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    out = quality_classifier.classify(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in out.collect()] == [0.5, 0.5]
