"""Main text of small made-up pages, and of all given ones against a plain cut of their article element."""

import html
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import jobs
from cartwheel.llm.page_text import extract_text, main_text

PROSE = "The cat sat on the mat and it was good for the cat and for the dog too."

# Made-up pages: what they hold and what is their text.
PAGES = {
    "no markup": ("plain text only", "plain text only"),
    "character references": ("<p>A &lt;b&gt; &amp;amp;&nbsp;\n &#228;", "A <b> &amp; ä"),
    "unclosed elements": (f"<div class=content><h2>Title<p>{PROSE}<p>Yes.<br>No.", f"Title\n{PROSE}\nYes. No."),
    "menu": (f"<ul><li><a href=x>One</a><li><a href=y>And two</a></ul><p>{PROSE}", PROSE),
    "named elements": (f"<div class='site-header'>{PROSE}</div><div class='post has-sidebar'><p>{PROSE}</div><div id=comments><article>{PROSE}</article></div>", PROSE),
    "notice in an article": (f"<article><header><h1>T</h1></header><p class=notice>{PROSE}</p><p class='overflow-hidden'>x<form>{PROSE}</form></article>", "T\nx"),
    "scripts": ('<style>p{}</style><script>if (a < b) "</p>"</script>text<!-- <p>gone</p> --> more', "text more"),
    "short blocks go with the nearest": (f"<p>{PROSE}<p>Near prose.<p>Near links.<p>{'<a href=x>link</a> ' * 15}", f"{PROSE}\nNear prose."),
    "numbers are no prose": (f"<p>{PROSE}<p>{'17 ' * 30}", PROSE),
    "but stay in an article": (f"<article><p>{PROSE}<p>{'17 ' * 30}</article>", f"{PROSE}\n{('17 ' * 30).strip()}"),
    "nothing": ("", ""),
    "only markup": ("<!DOCTYPE html><html><body></body></html>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_made_up_page(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<a " * 50_000, '"<a b="' * 20_000, "<a" * 50_000, "<!" * 20_000, "<div>" * 20_000 + "</b></ul>" * 20_000])
def test_broken_markup_takes_no_long_time(page):
    main_text(page)  # quadratic time would take minutes


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_articles_are_whole(spark, data_root, size):
    """The given pages have one article element each, whose headings and paragraphs are all to stay."""
    def article(page: str | None) -> str:
        inside = re.search(r"<article>(.*)</article>", page or "", re.DOTALL)
        pieces = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inside[1]).replace("<br>", " ")) if inside else []
        return "\n".join(text for p in pieces if (text := " ".join(html.unescape(p).split())))

    pages = {r["page_id"]: article(r["html"]) for r in jobs.table(spark, f"{data_root}/{size}", "pages").collect()}
    found = jobs.page_texts(spark, f"{data_root}/{size}").collect()
    assert {r["page_id"]: r["text"] for r in found} == pages
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_null_pages_and_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "<p>a", "z"), (2, "<p>a", "z")], "id long, html string, text string")
    found = pages.withColumn("main", extract_text("html"))
    assert sorted(map(tuple, found.select("id", "text", "main").collect())) == [(1, "x", ""), (2, "y", ""), (2, "z", "a"), (2, "z", "a")]
    assert pages.limit(0).select(extract_text(F.col("html"))).collect() == []
