"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from shelfspark.llm import queries
from shelfspark.llm.html_text import with_main_text
from shelfspark.sources.tables import create_small_df

ARTICLE_TEXT = (
    "The river rose in the night, and by morning the lower town was under water. " * 3
    + "End."
)
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(30))
PAGES = {
    "marked": (
        f"<header>Daily, news.</header><nav><ul>{LINKS}</ul></nav><div class=ad>{ARTICLE_TEXT}</div>"
        "<article><header><h1>Flood</h1></header><p>So.<div class='share-box'>Share, please.</div>"
        f"<section><h2>Then</h2><p>Dry.</section></article><aside><p>{ARTICLE_TEXT}</aside>"
        f"<section id=comments><article><p>{ARTICLE_TEXT}</article></section><footer>{ARTICLE_TEXT}</footer>",
        "Flood So. Then Dry.",
    ),
    "unmarked": (
        f"<div class=x1><ul>{LINKS}</ul></div><div class=x2>We use crumbs, you agree.</div>"
        f"<div class=x3><h1>Flood</h1><p>{ARTICLE_TEXT}<p>No.<ul><li>one<li>two</ul><p>{ARTICLE_TEXT}"
        f"<ul class=more>{LINKS}</ul></div><div class=x4><p>About us, in short.</div>",
        f"Flood {ARTICLE_TEXT} No. one two {ARTICLE_TEXT}",
    ),
    "nameless": (
        f"<div><p>Welcome, reader.</p></div><div><p>{ARTICLE_TEXT}</p><p>No.</p><p>{ARTICLE_TEXT}</p></div>"
        "<div><p>Made by us, long ago.</p></div>",
        f"{ARTICLE_TEXT} No. {ARTICLE_TEXT}",
    ),
    "nameless_comments": (
        f"<div><h1>Flood</h1><div><p>{ARTICLE_TEXT}<p>No.</div></div>"
        f"<div><div class=c><p>{ARTICLE_TEXT}</div><div class=c><p>{ARTICLE_TEXT}</div>",
        f"Flood {ARTICLE_TEXT} No.",
    ),
    "table_layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h1><p>{ARTICLE_TEXT}<tr><td>Made by us.</table>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "wrapped_in_a_form": (
        f"<body class=sidebar><form><div class=has-sidebar><main><p>{ARTICLE_TEXT}</p>"
        "<form><label>Your name, please.</label><button>Send</button></form></main></div></form>",
        ARTICLE_TEXT,
    ),
    "wrapper_named_like_furniture": (
        f"<div class='page sidebar-right'><div class=post><h1>Flood</h1><p>{ARTICLE_TEXT}</div>"
        "<div class=sidebar><p>About us, in short.</div></div>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "markup_and_references": (
        "<title>No</title><style>p{}</style><p>A<b>b</b>c &amp;lt; &#233;&eacute;<br>d\n\t e"
        "<script>var t='</p>';</script><!-- <p>no --><span hidden>no</span> 1 < 2</i></div>",
        "Abc &lt; éé d e 1 < 2",
    ),
    "linked_paragraph": (
        f"<article><h1><a href=/>Flood</a></h1><p>{ARTICLE_TEXT}<p><a href=/>Source</a></article>",
        f"Flood {ARTICLE_TEXT} Source",
    ),
    "anchored_headings": (
        f"<article><h1>Flood</h1><h2><a name=s>Night</a></h2><p>{ARTICLE_TEXT}"
        "<h3><a href='#day'>Day</a></h3><h2 id=related-floods>Related floods</h2><p>None."
        "<h4><a href=/other>Read on</a></h4><h2 id=comments>Comments</h2></article>",
        f"Flood Night {ARTICLE_TEXT} Day Related floods None.",
    ),
    "unclosed_anchor": (
        f"<a name=top><div><p>{ARTICLE_TEXT}<p>No.</div>",
        f"{ARTICLE_TEXT} No.",
    ),
    "nested_replies": (
        f"<article><header><h1>Flood</h1></header><p>So.<section><article><p>{ARTICLE_TEXT}</article>"
        f"<article><p>{ARTICLE_TEXT}</article></section></article>",
        "Flood So.",
    ),
    "nested_story": (
        f"<article><h1>Flood</h1><article><p>{ARTICLE_TEXT}</article></article>",
        f"Flood {ARTICLE_TEXT}",
    ),
    "marked_by_role": (
        f"<div role=main><p>{ARTICLE_TEXT}</div><div><p>{ARTICLE_TEXT} Us.</div>",
        ARTICLE_TEXT,
    ),
    "listing": (
        f"<article><p>{ARTICLE_TEXT}<pre>x <span class='token comment'># y</span></pre></article>",
        f"{ARTICLE_TEXT} x # y",
    ),
    "stray_end_tags": ("<div>One</p>two</br>three.</div>", "One two three."),
    "broken": ("<![oops]><p>Cut <b>off.<a href='", "Cut off."),
    "plain": ("Just  words", "Just words"),
    "only_furniture": (f"<nav>{LINKS}</nav><footer>{ARTICLE_TEXT}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
    "deep": ("<div>" * 20_000 + ARTICLE_TEXT, ARTICLE_TEXT),
    "long": (
        "<article>" + f"<p><b>{ARTICLE_TEXT}" * 20_000,
        " ".join([ARTICLE_TEXT] * 20_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page, "old", "mine") for name, (page, _) in PAGES.items()] * 2
    pages = create_small_df(
        spark, rows, "name string, html string, text string, blocks string"
    )
    assert with_main_text(pages.limit(0)).collect() == []
    return with_main_text(pages).drop("html").collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [row for row in extracted if row.name == name] == [
        (name, PAGES[name][1], "mine")
    ] * 2


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    for row in queries.page_texts(spark, medium_dir).join(pages, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
