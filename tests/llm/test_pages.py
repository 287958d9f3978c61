"""Web archives and page extraction, on pages made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import time

import pytest

from ledgerlink.llm import archive, html

PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var x = '</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "{body}<footer>&copy; Site</footer>")


def test_archive_gives_back_every_record(spark, scratch):
    rows = [(1, "http://a/1", "<p>é"), (2, "http://a/2\r\nX: y", "<p>é"), (3, None, None), (4, "u", ""), (5, "u", "x" * 100_000), (2, "http://a/2\r\nX: y", "<p>é")]
    archive.write_archive(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, sha256 int"), f"{scratch}/a")
    got = archive.read_archive(spark, f"{scratch}/a").collect()
    first = {1: None, 2: "1", 3: None, 4: "3", 5: None}
    expected = sorted((str(i), (h or "").encode(), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), first[i]) for i, _, h in rows)
    assert sorted((r["record_id"], bytes(r["payload"]), r["payload_digest"], r["refers_to"]) for r in got) == expected
    for r in got:
        head, _, rest = bytes(r["record"]).partition(b"\r\n\r\n")
        assert rest == (b"" if r["refers_to"] else bytes(r["payload"])) + b"\r\n\r\n"
        assert f"Content-Length: {len(rest) - 4}".encode() in head.split(b"\r\n")
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3


def test_articles(spark):
    bodies = {
        1: "<div class='ad'>Buy</div><article><h1>One &amp; two</h1><p>a\n b<b>c<br>d<p>e</p><form>no</form></article><div id=comments>me too</div>",
        2: "<article><h1>Two</h1><p>x &lt;y&gt;</p></article>", 3: "<p>no article here</p>",
    }
    pages = [(i, "http://h/" + str(i), PAGE.format(body=b), 1) for i, b in bodies.items()] + [(4, None, None, 1), (5, "http://h/5", "", 1), (None, "http://h/6", "<article>only", 1)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    got = {r["page_id"]: r["text"] for r in html.extract_text(df).collect()}
    assert got == {1: "One & two\na bc d\ne", 2: "Two\nx <y>", 3: "no article here", 4: "", 5: "", None: "only"}
    assert html.extract_text(df.limit(0)).count() == 0


def test_content_without_article_markup_is_found_by_the_wrapper(spark):
    page = "<body><div><a>Menu</a></div><div><h2>Story {0}</h2><p>{1}</p><h3>Always the same</h3></div><div>Imprint</div></body>"
    pages = [(i, "https://News.example/x", page.format(i, f"text of {i} " * 20)) for i in range(6)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    for r in html.extract_text(df).collect():
        assert r["text"] == f"Story {r['page_id']}\n" + " ".join([f"text of {r['page_id']}"] * 20)


def texts_of(spark, pages):
    df = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in html.extract_text(df).orderBy("page_id").collect()]


def test_every_template_of_a_host_keeps_its_text(spark):
    one = "<body><div>Menu</div><div><p>Story {0}</p><p>{0} is long enough</p></div>"
    other = "<body><p>Menu</p><table><tr><td>Row {0}</td></tr></table>"
    bodies = ["<article>Marked</article>", *(one.format(i) for i in "abc"), *(other.format(i) for i in "de")]
    expected = ["Marked", *(f"Story {i}\n{i} is long enough" for i in "abc"), "Row d", "Row e"]
    assert texts_of(spark, [("http://h/", b) for b in bodies]) == expected
    assert texts_of(spark, [(None, b) for b in bodies]) == expected


def test_only_text_that_all_pages_have_in_one_place_belongs_to_the_template(spark):
    page = "<body><div><h2>News</h2><p>{0}</p>{1}<h3>Share this</h3></div>"
    bodies = [page.format("one", ""), page.format("News", "<ul><li>only here</li></ul>"), page.format("two", "")]
    assert texts_of(spark, [("http://h/", b) for b in bodies]) == ["one", "News\nonly here", "two"]
    assert texts_of(spark, [("http://h/", bodies[0])] * 2) == ["News\none\nShare this"] * 2


def test_wrappers_also_decide_on_pages_that_mark_up_their_article(spark):
    page = "<body><div>Stories {0}</div><article><h1>Story {0}</h1><p>text of {0}</p><h3>Share this</h3></article>"
    bodies = [page.format(i) for i in range(html.SURE)]
    assert texts_of(spark, [("http://h/", b) for b in bodies]) == [f"Story {i}\ntext of {i}" for i in range(html.SURE)]
    assert texts_of(spark, [("http://h/", b) for b in bodies[1:]])[0] == "Story 1\ntext of 1\nShare this"  # too few pages to tell


def test_class_names_of_whole_pages_and_parts_of_names_hide_nothing(spark):
    bodies = ["<body class='single no-sidebar comments-open'><article class='post comments'>a<div class='no-sidebar'>b</div><div class='wide sidebar'>c</div></article>",
              "<body id=header><main role='banner'>d<p id=comments>e</p></main>"]
    assert texts_of(spark, [("http://h/", b) for b in bodies]) == ["a\nb", "d"]


def test_wrappers_are_union_free_expressions():
    fold = html.fold("<ul> <li> # </li> <li> # </li> <li> # </li> </ul>".split())
    assert fold == ["<ul>", "(<li> # </li>)+", "</ul>"]
    one, other = ([[x, False] for x in t.split()] for t in ("<p> # </p> <hr>", "<p> # </p> <b> # </b> <hr>"))
    assert html.wrapper_text(html.merge(one, other)) == "<p> # </p> [<b>] [#] [</b>] <hr>"


@pytest.mark.parametrize("page", ["<a " * 350_000, "<p>" + "<b>x" * 250_000, "<p>" + "<i>x</i> " * 110_000, "<p>a</p>" + "<p " * 300_000])
def test_broken_long_pages_take_time_in_proportion(page):
    start = time.process_time()
    text = "".join(t for kind, _, t in html.read_page(page) if kind == "text")
    assert time.process_time() - start < 20
    assert text.count("x") == page.count("x")
