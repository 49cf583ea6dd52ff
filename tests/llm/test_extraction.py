"""Tests for main text extraction across HTML page layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.extraction import (
    BlockThresholds,
    BlockLabel,
    classify_block,
    extract_main_text,
    extract_page_text,
)
from tallyhouse.llm.page_blocks import split_page
from tallyhouse.llm.queries import page_main_text
from tests.compare import collect_rows
from tests.llm.builders import table

TITLE = "The mill reopens"
FIRST_PARAGRAPH = " ".join(
    ["The mill on the river was closed for a year, and it is now in use again."] * 4
)
SECOND_PARAGRAPH = " ".join(
    ["Most of the work was done by people who live in the valley."] * 5
)
SHORT_PARAGRAPH = "It cost little."
ARTICLE = " ".join(
    [TITLE, FIRST_PARAGRAPH, SHORT_PARAGRAPH, SECOND_PARAGRAPH, "The end."]
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News"))
    + "</ul>"
)
UNRELATED_PARAGRAPH = " ".join(
    ["This is not a part of the story, but it is as long as one of them."] * 4
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Gazette</h1><nav>{MENU}</nav></header><main>
        <article>{BODY}<footer>Filed under mills</footer></article>
        <section><h2>Replies</h2><article><p>{UNRELATED_PARAGRAPH * 3}</p></article></section></main>
        <aside><p>{UNRELATED_PARAGRAPH}</p></aside><footer><p>{UNRELATED_PARAGRAPH}</p></footer>""",
    "telling names": f"""<div id="cookieNotice"><p>{UNRELATED_PARAGRAPH}</p></div><div class="menu">{MENU}</div>
        <div class="wrap has-sidebar"><div class="entry-content">{BODY}</div>
        <div class="sidebar"><p>{UNRELATED_PARAGRAPH}</p></div></div>
        <div id="comments"><div class="comment-content">{UNRELATED_PARAGRAPH * 5}</div></div>""",
    "meaningless names": f"""<div class="q1">{MENU}</div><div class="q2"><div class="x7ad3f">{BODY}
        </div><div class="q4"><h3>About</h3><p>{UNRELATED_PARAGRAPH}</p></div></div><div>&copy; 2024</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>All rights reserved</table>",
    "flat": f"<div>Weather: fine</div>{MENU}{BODY}{MENU}<div>All rights reserved</div>",
    "one form around everything": f"<form>{MENU}<div>{BODY}</div><button>Send</button></form>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1><p class="byline">By A. Miller</header>
        <p>{FIRST_PARAGRAPH}<div class="ad">{UNRELATED_PARAGRAPH}</div><p>{SHORT_PARAGRAPH}<form><p>Sign up</p><input></form>
        <p>{SECOND_PARAGRAPH}<p hidden>{UNRELATED_PARAGRAPH}<p style="display: none">{UNRELATED_PARAGRAPH}<p>The end.
        <h3>More</h3>{MENU}</article>""",
    "in unnamed parts, under the site's name": f"""<div><h1>Gazette</h1>{MENU}{MENU}
        <div><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p></div>{MENU}
        <div><p>{SECOND_PARAGRAPH}</p><p>The end.</p></div><div><p>{UNRELATED_PARAGRAPH[:99]}</p></div></div>""",
    "open for comments": f'<article class="comments-open">{BODY}</article><aside>{UNRELATED_PARAGRAPH * 9}',
    "in parts": f"""{MENU}<div class="k"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p></div>{MENU}
        <div class="k"><p>{SECOND_PARAGRAPH}</p><p>The end.</p></div><div class="m"><p>{UNRELATED_PARAGRAPH}</p></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    head = '<head><title>Gazette</title><style>p{}</style><script>x="<p>no</p>"</script></head>'
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("markup", "label"),
    [
        (FIRST_PARAGRAPH, BlockLabel.GOOD),
        (FIRST_PARAGRAPH[:100], BlockLabel.LIKELY),
        (
            f'{FIRST_PARAGRAPH} <a href="/">{FIRST_PARAGRAPH[:150]}</a>',
            BlockLabel.LIKELY,
        ),
        (f'{FIRST_PARAGRAPH} <a href="/">{FIRST_PARAGRAPH * 2}</a>', BlockLabel.BAD),
        (SHORT_PARAGRAPH, BlockLabel.DOUBTFUL),
        ("Flour Bread Grain Wheel " * 20, BlockLabel.DOUBTFUL),
    ],
)
def test_first_pass_block_classification(markup, label):
    (block,), _ = split_page(markup)
    assert classify_block(block, BlockThresholds()) is label


def test_short_blocks_are_classified_by_adjacent_blocks():
    page = f"""<div>lost</div>{MENU}<div>also lost</div><h2>Heading</h2><p>{FIRST_PARAGRAPH}</p>
        <div>kept</div><pre>x = 1</pre><p>{SECOND_PARAGRAPH}</p><div>stranded</div>{MENU}"""
    assert (
        extract_page_text(page)
        == f"Heading {FIRST_PARAGRAPH} kept x = 1 {SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p>\n A&amp;B&nbsp;&#233;&#x1F600;\t<b>wo</b>rd<br>next<!-- no --> &lt;p&gt; "
    for truncated_markup in ("", '<a href="', "<!-- never closed"):
        assert extract_page_text(page + truncated_markup) == "A&B é😀 word next <p>"


@pytest.mark.parametrize(
    "page", ["", "<", MENU, f"<footer>{UNRELATED_PARAGRAPH}</footer>", "<![x y", "</p>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(
        "<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 5000
    ) == " ".join([FIRST_PARAGRAPH] * 5000)
    assert extract_page_text("<div>" * 20_000 + BODY) == ARTICLE
    assert extract_page_text(f"<article>&#{'0' * 5000}65;&#{'9' * 5000};") == "A�"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a\thref=x> </a> <h1> <article> <nav> <li> <td> <svg> <![ <!-- &# <"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(" "), FIRST_PARAGRAPH])
        | st.text(max_size=5)
    )
)
def test_malformed_html_returns_whitespace_normalised_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    schema = "page_id bigint, html string, text string, N_CHARS string"
    rows = [(None, None, "old", None), *[(1, "<article>é😀", None, "old")] * 2]
    extracted = extract_main_text(table(spark, schema, rows))
    assert collect_rows(extracted) == {
        (None, None, "", 0): 1,
        (1, "<article>é😀", "é😀", 2): 2,
    }
    assert extract_main_text(table(spark, schema, [])).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark):
    pages = table(spark, "html binary", [(b"<article>caf\xe9 au lait",)])
    assert extract_main_text(pages).first().text == "caf\ufffd au lait"


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    expected = {}
    for page in pq.read_table(f"{sample_data}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<.*?>", " ", article_html)).split()
        )
    assert (
        dict(page_main_text(spark, sample_data).select("page_id", "text").collect())
        == expected
    )
