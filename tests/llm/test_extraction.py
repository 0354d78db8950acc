"""Tests that the full article is extracted without boilerplate across page layouts. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import jobs
from ledgerloom.llm.extraction import extract_main_text, html_to_main_text
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpora import with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, flooding the meadow, the lane and two barns near the old mill."
SECOND_PARAGRAPH = "By noon, the water had fallen, and the farmers, tired but relieved, began to count the cost."
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End."

BOILERPLATE_HTML = "<p>" + "Noise, more noise, and yet more noise. " * 12 + "</p>"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/more'>Another story, with a long title, to read next</a>" * 12
    + "</ul>"
)
COMMENT_HTML = "<p>I read this twice, and, frankly, I think the council, not the weather, is to blame for it.</p>"
HTML_FRAGMENTS = "< > </ <! <![ <!-- <? & &# ; x = ' <p> </p> <a <li> <td> <h1> <br/> <header>".split()

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE}</article></main>"
    f"<aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}</footer>",
    "named divisions": f"<div id=header><h1>Site</h1></div><div class=cookie-notice>{BOILERPLATE_HTML}</div>"
    f"<div class=post>{ARTICLE}</div><div id=rightSidebar>{BOILERPLATE_HTML}</div><div id=comments>{BOILERPLATE_HTML}</div>",
    "nameless divisions": f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE}</div></div><div><p>All rights reserved.</p></div>",
    "a table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE}<tr><td>Imprint</table>",
    "a table with fonts": f"<table><tr><td>{LINK_LIST_HTML}<td><font>Flood<br>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<br>End.</font><td>Buy</table>",
    "clutter inside": f"<article><h1>Flood</h1><div class=ad>Buy</div><p>{FIRST_PARAGRAPH}</p><form>{BOILERPLATE_HTML}</form>"
    f"<script>a='<p>x</p>'</script><p>{SECOND_PARAGRAPH}<!-- x --><p hidden>x<p>End.</p>{LINK_LIST_HTML}"
    f"<section class=comments><article>{BOILERPLATE_HTML}</article></section></article>",
    "a header of its own": f"<article><header><h1>Flood</h1><span>Share</span></header><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
    "</div><div><p>End.</div><footer>Tags</footer></article>",
    "split around an advert": f"<div><h1>Flood</h1><div class=part><p>{FIRST_PARAGRAPH}</div><div class=advert>{BOILERPLATE_HTML}</div>"
    f"<div class=part><p>{SECOND_PARAGRAPH}</div><div class=part><p>End.</div></div>",
    "line breaks only": f"<div>{LINK_LIST_HTML}</div><div>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</br>End.</div>",
    "a list and a quotation": f"<div><h1>Flood</h1><ul><li>{FIRST_PARAGRAPH}<li>{SECOND_PARAGRAPH}</ul><blockquote>End.</blockquote></div>",
    "misleading wrappers": f"<body class=sidebar><form><div class='page-with-sidebar'><div class='post has-comments'>"
    f"{ARTICLE}</div><div class=sidebar>Short</div></div></form></body>",
    "unclosed tags": f"<head><title>Site</title><body><div><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<br><p><a name=x>{SECOND_PARAGRAPH}<p>End.",
    "meaningless names": f"<p>We count our visitors.</p><div class=c1>{LINK_LIST_HTML}</div><div class=c2>{ARTICLE}</div>"
    f"<div class=c3><p>{FIRST_PARAGRAPH}</p></div><div class=c4><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div></div>",
    "equal columns": f"<div class=col><article>{ARTICLE}</article></div><div class=col><p>{FIRST_PARAGRAPH}</p></div>",
    "sections apart from the headline": f"<div class=post><header><h1>Flood</h1></header><div><section><p>{FIRST_PARAGRAPH}"
    f"<p>{SECOND_PARAGRAPH}</section><section>End.</section></div></div><p>Imprint</p>",
    "teasers marked as articles": f"<div>{ARTICLE}</div><section>{'<article><p>Read on.</p></article>' * 9}</section>",
    "nameless remarks": f"<article>{ARTICLE}</article><div><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "a long signed thread": f"<div>{ARTICLE}</div><div>{f'<div><b>Ann</b>{COMMENT_HTML}</div>' * 30}</div>",
    "a listed thread": f"<article>{ARTICLE}</article><ol>{f'<li><cite>Ann</cite><time>May</time>{COMMENT_HTML}' * 60}</ol>",
    "a counted thread": f"<div>{ARTICLE}<h3>Comments (3)</h3>{f'<div>{COMMENT_HTML}</div>' * 3}</div>",
    "a captioned thread": f"<div>{ARTICLE}</div><div><h3>Comments</h3>{COMMENT_HTML * 30}</div>",
    "a thread in the article": f"<article>{ARTICLE}<section><h2>Reader comments</h2>{COMMENT_HTML * 3}</section></article>",
    "nameless teasers": f"<div>{ARTICLE}</div><div>{f'<div><h3><a href=/x>More</a></h3>{COMMENT_HTML}</div>' * 30}</div>",
    "related links": f"<article>{ARTICLE}<div><h3>Related articles</h3>{LINK_LIST_HTML}</div></article>",
    "a line of links": f"<div>{ARTICLE}<p><a href=/a>Share</a> | <a href=/b>Mail</a> | <a href=/c>Print</a></div>",
    "nameless adverts": f"<div><h1>Flood</h1><div><a href=/buy>Cheap boots</a></div><p>{FIRST_PARAGRAPH}</p>"
    f"<div><span>Advertisement</span><p>Buy boots.</p></div><p>{SECOND_PARAGRAPH}<p>Sponsored<p>End.</div>",
    "wrapped paragraphs": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div><p>End.</div></div>"
    "<div>Imprint</div>",
    "an article open to comments": f"<article class='post comments-open'>{ARTICLE}</article>",
    "a wrapper outweighed by clutter": f"<form><div class=sidebar-right>{ARTICLE}</div></form>"
    f"<div class=comments><article>{BOILERPLATE_HTML * 3}</article></div><div class=footer>{BOILERPLATE_HTML * 3}</div>",
}

BOILERPLATE_LOOKALIKES = [
    f"<section><h2>Comments</h2><p>{FIRST_PARAGRAPH}</p></section>",
    f"<h2>One response to the flood</h2><p>{FIRST_PARAGRAPH}</p>",
    "<table><tr><th>Advertisement</th><th>Comments</th></tr><tr><td>Boots</td><td>Sold out</td></tr></table>",
    "<div>The <b>advertisement</b> was withdrawn.</div>",
    f"<div>{f'<div><b>What then?</b><p>{SECOND_PARAGRAPH}</p></div>' * 3}</div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert html_to_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "part", BOILERPLATE_LOOKALIKES, ids=range(len(BOILERPLATE_LOOKALIKES))
)
def test_keeps_article_content_that_resembles_boilerplate(part):
    assert html_to_main_text(f"<div>{ARTICLE}{part}</div>") == " ".join(
        [EXPECTED_TEXT, *re.sub("<[^>]*>", " ", part).split()]
    )


def test_job_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(jobs.extract_pages(spark, medium_dir)) == sort_rows(expected)


def test_decodes_entities_once_and_does_not_split_words_at_inline_tags():
    page = "<p> Fish &amp;amp;\n\tch<i>ip</i>s&nbsp;&lt;b&gt; &#x1F600;, see <a href=/>this</a>.</p>"
    assert html_to_main_text(page) == "Fish &amp; chips <b> 😀, see this."


def test_handles_very_long_numeric_character_references():
    assert html_to_main_text(f"<p>&#{'0' * 9000}65; &#{'9' * 9000};</p>") == "A \ufffd"


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<html></html>",
        f"<nav>{LINK_LIST_HTML}</nav><footer>{BOILERPLATE_HTML}</footer>",
        LINK_LIST_HTML,
    ],
)
def test_returns_empty_text_for_page_without_article(page):
    assert html_to_main_text(page) == ""


def test_handles_very_long_and_deeply_nested_pages():
    assert html_to_main_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000) == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert (
        html_to_main_text("<div><span>" * 20_000 + ARTICLE + "</b>" * 20_000)
        == EXPECTED_TEXT
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(html_to_main_text("".join(fragments)), str)


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    rows = [
        (None, "plain", "old"),
        (1, None, "old"),
        (2, ARTICLE, None),
        (2, ARTICLE, None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == [
        (None, "plain"),
        (1, ""),
        *[(2, EXPECTED_TEXT)] * 2,
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
