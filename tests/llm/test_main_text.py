"""Test main text extraction on synthetic HTML pages."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.main_text import extract_main_text, html_to_main_text
from starmart.sources.literals import create_literal_table
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support import sorted_rows, sample_dir

A, B, C, D = (
    f"{generate_text(seed, 12)}, {generate_text(-seed, 12)}, and so on."
    for seed in (1, 2, 3, 4)
)
BOILERPLATE = f"<p>{generate_text('noise', 30)}, noise, noise, noise.</p>"
MENU = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
ARTICLE = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE_BLOCKS = [A, "Short.", B]
READER_COMMENTS = f'<div class="c"><b>Reader</b> wrote{BOILERPLATE}</div>' * 20
LINKS = f'<p><a href="/">{C}</a> more</p>' * 9

# Page layouts from which only the article text should be extracted.
ARTICLE_LAYOUTS = {
    "landmarks": f"<header>{BOILERPLATE}</header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{BOILERPLATE * 9}</aside>",
    "classes": f'<div class="cookiebar">{BOILERPLATE}</div><div>{ARTICLE}</div><div id="leftAd_slot">{BOILERPLATE * 9}</div>',
    "no marks": f"<div><ul>{MENU}</ul></div><div><div>{ARTICLE}</div></div><div>All rights reserved</div>",
    "link farm": f'<div class="x">{ARTICLE}<a href="/">Next page</a></div><div class="y">{LINKS}</div>',
    "comments": f'<article>{ARTICLE}<section id="comments"><article>{BOILERPLATE * 20}</article></section></article>',
    "unmarked comments": f'<div class="a">{ARTICLE}</div><div class="b"><h3>Your views</h3>{READER_COMMENTS}</div>',
    "headed comments": f"<article>{ARTICLE}<section><h2>Comments (1)</h2>{BOILERPLATE * 9}</section></article>",
    "inside": (
        f'<article><p>{A}<script>"</p>"</script></p><div class="ad">{BOILERPLATE}</div><form>{BOILERPLATE}</form><ul>{MENU}</ul>'
        f'<p hidden>x</p><p>Short.<span style="display: none">x</span><!-- x --></p><p>{B}<footer>x</footer></article>'
    ),
    "table layout": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td>All rights reserved</table>",
    "page in a form": f'<form><nav>{MENU}</nav><div id="content">{ARTICLE}</div></form>',
    "endless tags": ARTICLE + "<a <!-- <![" * 100_000,
    "deep": "<div>" * 20_000 + ARTICLE + "</span>" * 20_000,
}
PAGES = {name: (html, ARTICLE_BLOCKS) for name, html in ARTICLE_LAYOUTS.items()} | {
    "siblings": (
        f'<div>{BOILERPLATE}<h1>Title</h1><div class="part">{ARTICLE * 3}</div><div>Buy</div><div class="part"><p>End.</div>',
        ["Title", *ARTICLE_BLOCKS * 3, "End."],
    ),
    "strong sibling": (
        f'<div class="a">{ARTICLE * 3}</div><div class="b"><div>{ARTICLE * 2}</div></div>',
        ARTICLE_BLOCKS * 5,
    ),
    "heading between parts": (
        f'<div class="a">{ARTICLE * 3}</div><h2>Next</h2><div class="a">{ARTICLE}</div><h2>Elsewhere</h2>',
        [*ARTICLE_BLOCKS * 3, "Next", *ARTICLE_BLOCKS],
    ),
    "divs as paragraphs": (
        f"<div><div>{A * 3}</div><div>Short.</div></div><div>Imprint</div>",
        [A * 3, "Short."],
    ),
    "sections": (
        f"<article><header><h1>Title</h1>Today</header><section>{ARTICLE * 3}</section><section><h2>More</h2><p>{C}",
        ["Title", *ARTICLE_BLOCKS * 3, "More", C],
    ),
    "wrappers": (
        f'<form><div class="sidebar-layout"><div class="has-ads"><h1>Title</h1>{ARTICLE}',
        ["Title", *ARTICLE_BLOCKS],
    ),
    "open tags": (
        f'<div><p><b>{A}<br><p class="notice">x<p>Short.</b><ul><li>one<li>two</ul>{B}</',
        [A, "Short.", "one", "two", B],
    ),
    "breaks": (f"<div>{A}<br>{B}<br> <br>{C}</div>", [f"{A} {B}", C]),
    "text": (
        "<p> a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;\n\tc<i>d</i> &amp;amp; 1 < 2\x1c </p>",
        ["a&b <i> é😀 cd &amp; 1 < 2\x1c"],
    ),
    "links in prose": (
        f'<article><p>{A}</p><p>See <a href="/">this other page</a></p>',
        [A, "See this other page"],
    ),
    "tie": (
        f'<div class="x"><p>{A}</p></div><div class="y"><p>{A[::-1]}</p></div><ul>{MENU}</ul>',
        [A],
    ),
    "furniture only": (
        f"<title>x</title><nav>{MENU}</nav><ul>{MENU}</ul><footer>{BOILERPLATE}</footer>",
        [],
    ),
    "broken markup": (
        f"""<![if x]><p title='a>b'>{A}&#{"9" * 5000};<svg/><?pi?></p><a href="cut""",
        [f"{A}\ufffd"],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    html, expected_blocks = PAGES[name]
    assert html_to_main_text(
        f"<!DOCTYPE html><html><head><style>p {{}}</style></head><body>{html}"
    ) == "\n\n".join(expected_blocks)


def test_main_text_matches_article_element_in_sample_pages():
    for html in pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet")[
        "html"
    ].to_pylist():
        article = html.partition("<article>")[2].partition("</article>")[0]
        expected_blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert html_to_main_text(html) == "\n\n".join(filter(None, expected_blocks))


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div li td tr h1 b nav br article svg form".split()
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS, "<a href>", "</a>", "<![x", "<!--", "<", "&#0;", " ", "word", D]
        )
    ).map("".join)
)
def test_malformed_html_yields_non_empty_normalized_blocks(html):
    text = html_to_main_text(html)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_edge_case_rows(spark):
    paragraphs = [generate_text(n, 40) for n in range(20_000)]
    text_by_html = {
        None: "",
        "": "",
        "😀 bare": "😀 bare",
        "<p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        *((n, "url", html) for n, html in enumerate(text_by_html)),
        *[(None, None, "😀 bare")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_literal_table(spark, rows, "page_id long, url string, html string")
    )
    result_df = extract_main_text(
        pages_df.withColumns({"text": pages_df.url, "n_chars": pages_df.url})
    )
    assert sorted_rows(result_df) == sort_rows(
        (n, url, text_by_html[html], len(text_by_html[html])) for n, url, html in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
