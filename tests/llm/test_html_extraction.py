"""Tests for main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworth.llm import queries
from tallyworth.llm.html_extraction import LineBlockConfig, extract_main_text
from tallyworth.llm.html_lines import Line
from tests.llm.samples import collect_sorted_column, get_physical_plan, prose
from tests.rows import collect_multiset, make_multiset, columns

main_text = LineBlockConfig().main_text

BLOCKS = ["A title", prose(90, 1), "Short.", prose(70, 2), "The end"]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
STORY = TITLE + BODY
LINKS = "".join(f'<li><a href="/{i}">{prose(3, i)}</a></li>' for i in range(40))
MENU = f"<ul>{LINKS}</ul>"
CHATTER = f"<p>{prose(25, 3)}</p>"
ESSAY = f"<p>{prose(900, 4)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{CHATTER}</header><nav>{MENU}</nav><main><article>{STORY}"
    f"</article><section>{ESSAY}</section></main><aside>{ESSAY}</aside><footer>{ESSAY}</footer>",
    "named": f'<div class="cookie-notice">{ESSAY}</div><div class="post has-sidebar">{STORY}'
    f"<div id=comments><article>{ESSAY}</article></div></div><form>{ESSAY}<input></form>",
    "unnamed": f"<div>Cookies are used.</div><div>{MENU}</div><div><div>{STORY}</div>"
    f"<div><div>{CHATTER}</div><div>{CHATTER}</div></div></div><div>All by us</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{CHATTER}</tr><tr><td>Imprint</table>",
    "flat": f"<body>{MENU}{STORY}{MENU}</body>",
    "in a form": f"<form><nav>{MENU}</nav><main>{STORY}</main><p>Sign up</p></form>",
    "unclosed": f"<nav>{MENU}<article>{STORY.replace('</p>', '')}",
    "reply": f"<article>{STORY}<article>{ESSAY}</article><div hidden>{ESSAY}</div></article>",
    "divs": f"<div>{MENU}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "wrapper": f'<div class="sidebar-left"><div class="comments-open">{STORY}</div>'
    f'<div class="sidebar">{ESSAY}</div></div>',
    "sections": f"<div>{ESSAY}</div><main>{STORY.replace('<p>', '</section><section><p>')}</main>",
    "breaks": f"<div>Hello</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Goodbye</div>",
    "title above the body": f"<div>{TITLE}<div><div>{BODY}</div></div></div><div>{CHATTER}</div>",
    "site name above the title": f"<div><h1>Site</h1><div>{STORY}</div></div>",
    "site name above a subtitle": f"<div><h1>Site</h1><div>{STORY.replace('h1', 'h2')}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(
        f"<html><head><title>Tab</title></head>{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("tag", ["article", "main"])
def test_semantic_tag_with_plain_text_excludes_siblings(tag):
    page = f"<div><h1>Site</h1><{tag}>{BLOCKS[1]}</{tag}><div>All by us</div></div>"
    assert main_text(page) == BLOCKS[1]


def test_content_spans_follow_rise_and_drop_in_text_density():
    lines = [
        Line("x", length)
        for length in (9, 0, 0, 0, 5, 100, 0, 80, 0, 0, 0, 20, 0, 0, 0, 90)
    ]
    assert LineBlockConfig().distribution(lines)[:9] == [
        9,
        9,
        9,
        0,
        5,
        105,
        105,
        180,
        80,
    ]
    assert list(LineBlockConfig().stretches(lines)) == [(4, 8), (15, 16)]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><p title="a > b">Fish\n &amp; <b>ch</b>ips&#33; <a href=x>1 < 2</a></p>
        <script>if (a < b) write("</p>")</script><style>p{}</style><!-- <p>not this</p> -->
        <div class="ad">Buy now</div><P>&lt;i&gt; &amp;amp;</P></article>"""
    assert main_text(page) == "Fish & chips! 1 < 2\n<i> &amp;"


@pytest.mark.parametrize(
    ("digit", "ending", "character"),
    [("9", "", "\ufffd"), ("0", "", "\ufffd"), ("0", "65", "A")],
)
def test_oversized_numeric_entity_decodes_to_one_character(digit, ending, character):
    assert main_text(f"<p>a &#{digit * 5000}{ending}; b</p>") == f"a {character} b"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x\n", "<p>", "</div>", "<div>", "<a href", "<!--", "<td"]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<div>", "</b>", "<p><b>x"]
)
def test_pathological_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_extract_main_text_handles_edge_cases(spark):
    long_text = prose(200_000, 5)
    pages_df = columns(
        spark, html=[None, "", "<nav>x</nav>", "Hi 𝄞", "Hi 𝄞", long_text], text=[1] * 6
    )
    result_df = extract_main_text(pages_df)
    expected = [("", 0)] * 3 + [("Hi 𝄞", 4)] * 2 + [(long_text, len(long_text))]
    assert collect_multiset(result_df, "text", "n_chars") == make_multiset(*expected)
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracted_text_matches_article_element_on_sample_pages(
    spark, larger_sample_dir
):
    def extract_article_text(page: str) -> str:
        article_html = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pq.read_table(f"{larger_sample_dir}/pages.parquet").sort_by("page_id")[
        "html"
    ]
    actual = collect_sorted_column(
        queries.page_texts(spark, larger_sample_dir), "text", "page_id"
    )
    assert actual == [extract_article_text(page) for page in pages.to_pylist()]
