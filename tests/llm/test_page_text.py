"""Main text of small pages written for these tests."""

import time

import numpy as np
import pytest

from tracklake.llm import page_text

BODY = "<p>It rained, and the river rose.</p><p>Nobody slept; all of them watched the water.</p>"
TEXT = "It rained, and the river rose. Nobody slept; all of them watched the water."


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("plain  words\n only", "plain words only"),
        ("<nav><a href=x>Home</a></nav>", ""),
        (f"<html><head><title>T</title></head><body><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><article><h1>High water</h1>{BODY}</article><footer>c</footer></body></html>", f"High water {TEXT}"),
        (f"<div class='top-menu'><a>Home</a></div><div id=content><h2>Flood</h2>{BODY}</div><div class='cookie-notice'>We use cookies, as everyone does, to keep you logged in.</div>", f"Flood {TEXT}"),
        (f"<div><a>Home</a> <a>News</a></div><div>{BODY}</div>", TEXT),
        (f"<header><h1>Site</h1></header><main>{BODY}<section id='comments'><p>First, I disagree. Second, no.</p></section><aside>More.</aside><form>Name <input></form></main>", TEXT),
        ("<article><p>a<b>b</b> c<br>d &amp;amp; &lt;p&gt; &eacute;&#8217;&nbsp;e<!-- no --><script>x('</p>')</script></p></article>", "ab c d &amp; <p> é’ e"),
        ("<article><p><b>Short.<br><p>Next one", "Short. Next one"),
        ("<article>x < y and a <b title='>'>tag</b></article>", "x < y and a tag"),
        (f"<body class='has-sidebar'>{BODY}<p style='display:none'>Hidden, surely.</p></body>", TEXT),
        (f"<div class='has-sidebar'><article>{BODY}</article></div>", TEXT),
        (f"<div class='has-sidebar'><div>{BODY}</div></div><div class='sidebar'>Read more.</div>", TEXT),
        (f"<article>{BODY}<h2 id='related-work'>Related work</h2>{BODY}<h2 id=search>Search</h2>{BODY}</article>", f"{TEXT} Related work {TEXT} Search {TEXT}"),
        (f"<article>{BODY}</article><div class='related'><article>Another flood.</article></div>", TEXT),
        (f"<article>{BODY}<h2><a>Later</a></h2><p><a>See the map</a></p><ul><li><a>Home</a><li><a>News</a></ul><table><tr><td>1<td>2</table>{BODY}</article>", f"{TEXT} Later See the map 1 2 {TEXT}"),
        ("<article><ul><li><a>Linked item</a></ul><table><tr><td>1<td>2</table></article>", "Linked item 1 2"),
    ],
)
def test_main_text(html, expected):
    assert page_text.main_text(html) == expected


LONG = [
    "The rain began on Monday, and by Tuesday night the river had risen above the old bridge; nobody had seen that before.",
    "People carried what they could to the upper floors, while the fire brigade, short of boats, went from house to house.",
    "On Thursday the water fell, slowly at first, and left mud, broken fences and a smell that stayed for weeks.",
]
STORY = "".join(f"<p>{2 * (text + ' ')}</p>" for text in LONG)
TOLD = " ".join(f"{text} {text}" for text in LONG)
REPLY = "<p>First, I disagree; second, you forget the dam. " + "It broke, as we all know, at night. " * 20 + "</p>"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class='story'>{}</div>"])
@pytest.mark.parametrize(
    "inside, expected",
    [
        (f"{STORY}<div id='comments'>{REPLY * 3}</div>", TOLD),
        (f"{STORY}<section class='comments'><article>{REPLY}</article><article>{REPLY}</article></section>", TOLD),
        (f"<div class='cookie-notice'>{REPLY * 3}</div>{STORY}", TOLD),
        (f"{STORY}<div><p>Buy one, get one free, only today!</p></div>{STORY}", f"{TOLD} {TOLD}"),
        (f"<h2>High water</h2>{STORY}<p>It rained.</p><table><tr><td>Monday<td>2 m</table><ul><li>mud</ul>{STORY}", f"High water {TOLD} It rained. Monday 2 m mud {TOLD}"),
    ],
)
def test_what_belongs_to_the_article(around, inside, expected):
    page = f"<nav><a href=x>Home</a></nav>{around.format(inside)}<footer>The end.</footer>"
    assert page_text.main_text(page) == expected


def test_path_ratios_decide_inside_the_article(monkeypatch):
    page = f"<article>{STORY}<div><p>Buy one, get one free, only today!</p></div></article>"
    assert page_text.main_text(page) == TOLD
    monkeypatch.setattr(page_text, "_fused_ratios", lambda blocks: (np.ones(len(blocks)), np.ones(len(blocks))))
    assert page_text.main_text(page) == f"{TOLD} Buy one, get one free, only today!"


@pytest.mark.parametrize("html", ["<div>" * 30_000 + "end", "<p>" * 60_000, "</b></p>" * 60_000, "<a \"" * 20_000, "<!--" * 50_000, "<li>x" * 40_000, "&" * 100_000])
def test_broken_markup_takes_linear_time(html):
    start = time.monotonic()
    page_text.main_text(html)
    assert time.monotonic() - start < 10


def test_rows(spark):
    rows = [(1, None, "u"), (2, f"<article>{BODY}</article>", None), (2, f"<article>{BODY}</article>", None), (None, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted((tuple(r) for r in page_text.extract(pages, ["page_id"]).collect()), key=str)
    assert got == [(1, ""), (2, TEXT), (2, TEXT), (None, "")]
    assert page_text.extract(pages.limit(0), ["page_id"]).count() == 0
