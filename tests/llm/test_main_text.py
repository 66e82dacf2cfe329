"""Tests for main text extraction from synthetic page layouts and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from callsieve.llm import queries
from callsieve.llm.main_text import extract_main_text, main_text
from callsieve.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, data_folder, collect_rows, count_shuffles

FIRST_PARAGRAPH = "The river rose in the night, and by morning, as the ferryman had said, the low road was gone."
SECOND_PARAGRAPH = "Nobody was hurt, although the mill, the bakery and two barns stood in water for a week."
COMMENT_HTML = "<p>I was there, and I must say, with respect, that it was much worse than this, truly.</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, which you may like, number {n}</a>'
    for n in range(12)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>Slogan</p></header><nav><ul>{LINKS_HTML}</ul></nav><main><article>
        <header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</p></section><div class="adSlot">Buy now</div>
        <section><p>{SECOND_PARAGRAPH}<p>End.</section><footer>Filed under rain</footer></article>
        <section id="comments"><article>{COMMENT_HTML * 9}</article></section></main><aside>{COMMENT_HTML}</aside>""",
    "plain divs": f"""<div><ul>{LINKS_HTML}</ul></div><div><h2>Flood</h2><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><p>End.</p>
        <div><a href="/">Back</a></div></div><div>All rights kept</div>""",
    "split body": f"""<div class="cookie-notice">{COMMENT_HTML}</div>
        <div><div class="part"><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class="x"><ul>{LINKS_HTML}</ul></div><div class="part"><p>End.</div></div>""",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br> <br>End.<tr><td>Imprint</table>",
    "div paragraphs": f"<div><ul>{LINKS_HTML}</ul></div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>End.",
    "names that mention furniture": f"""<div class="page has-sidebar" id="contentWithAds">
        <div class="post tag-social category-advertising no-comments"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>End.</div>
        <div class="sidebar-with-border">{COMMENT_HTML * 9}</div></div>""",
    "all in a form": f"""<body class="has-sidebar"><form><div class="with-sidebar"><main><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}<span hidden>unseen</span></p><p style="display: none">unseen</p>
        <p>End.</p></main></div></form><form><p>Sign up, today, for more</p><input></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(LAYOUTS[layout])
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nEnd."
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;i&gt;\n\t <b>bo</b>ld<br>on</p>",
            "a &amp; b é😀 <i> bold on",
        ),
        (
            '<title>T</title><script>var p = "</p><p>x";</script><style>p {}</style><!-- <p>y --><p>Text',
            "Text",
        ),
        (
            "<article><p>Hi</p><p>Hi</p><p><a href=x>A link</a></p></article><div>Other words</div>",
            "Hi\nHi\nA link",
        ),
        ("<![unknown]></div></p>bare text <", "bare text <"),
        (f"<nav>Menu</nav><ul>{LINKS_HTML}</ul>", ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(page, expected):
    assert main_text(page) == expected


MARKUP = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <article> <nav> <br> <![ <!-- <script> <svg/> &#99999999999;"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*MARKUP.split(), "text, ", "\n", "<"]), max_size=30).map(
        "".join
    )
)
def test_arbitrary_markup_produces_trimmed_non_empty_lines(page):
    assert all(
        line == " ".join(line.split()) != "" for line in main_text(page).splitlines()
    )


def test_handles_edge_case_rows_and_large_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<div>" * 50_000 + "deep": "deep",
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    expected_by_page |= {"<p>😀 &#" + "9" * 5_000 + ";": "😀 \ufffd"}
    rows = [
        (page_id, None, page) for page_id in (None, 1, 1) for page in expected_by_page
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "n_chars", "_bytes"], lit("extra"))
    )
    expected = [
        (page_id, None, expected_by_page[page], len(expected_by_page[page]))
        for page_id, _, page in rows
    ]
    assert_same_rows(collect_rows(extract_main_text(pages_df)), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark):
    data_dir = data_folder("sf0.1")

    def extract_article_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in collect_rows(
            spark.read.parquet(str(data_dir / "pages.parquet"))
        )
    ]
    result_df = queries.page_texts(spark, str(data_dir))
    assert count_shuffles(result_df) == 0
    assert_same_rows(collect_rows(result_df.drop("n_chars")), expected)
