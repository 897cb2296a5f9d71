import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapeworks.llm import queries
from tapeworks.llm.html_text import LineBlockConfig, extract_articles

# Synthetic page content.
LONG_PARAGRAPH = (
    "A sentence that is long enough to count as running text, and which goes on for quite a while after that. "
    * 2
)
BODY_HTML = f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p><p>Short.</p>"
ARTICLE_TEXT = f"Title\n{LONG_PARAGRAPH.strip()}\nShort."
MENU_HTML = (
    "<div><ul>"
    + "<li><a href='/x'>A menu entry with several words</a>" * 20
    + "</ul></div>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<title>T</title><header><h1>Site</h1></header><article>{BODY_HTML}</article><footer>{LONG_PARAGRAPH}</footer>",
        f"{MENU_HTML}<div><div>Buy now</div></div><div><div>{BODY_HTML}</div></div><div><div>All rights reserved</div></div>",
        f"<div class='cookie-notice'>{LONG_PARAGRAPH}</div><div id=content>{BODY_HTML}</div><div id='comments'><p>{LONG_PARAGRAPH}</p></div>",
        f"<main>{BODY_HTML}<aside>{LONG_PARAGRAPH}</aside><form>Name <input></form><section class=comments>{LONG_PARAGRAPH}</section></main>",
        f"<article><header><h1>Title</h1></header><p>{LONG_PARAGRAPH}<div class='ad'>{LONG_PARAGRAPH}</div><p>Short.</article>",
        f"<body class='sidebar'><form><div class='has-sidebar tag-ads'>{BODY_HTML}</div><p hidden>{LONG_PARAGRAPH}</p></form></body>",
        f"<script>var x = '</p><article>';</script><style>p{{}}</style><!-- <p>{LONG_PARAGRAPH} --><div title='a>b'>{BODY_HTML}",
        f"<div class='content-sidebar-wrap'><article>{BODY_HTML}</article><div class=sidebar>{LONG_PARAGRAPH}</div></div>",
        f"<div class='layout sidebar-right'><div>{BODY_HTML}</div><div class='layout__sidebar'>{LONG_PARAGRAPH}</div></div>",
        f"<div class='below-nav'>{LONG_PARAGRAPH}<main>{BODY_HTML}</main>{LONG_PARAGRAPH}</div>",
        f"<article class='post comments-open'>{BODY_HTML}<div id='commentList'><p>{LONG_PARAGRAPH}</p></div></article>",
        f"<main><header><h1>Site</h1></header><article>{BODY_HTML}<section><article>{LONG_PARAGRAPH}</article></section></article>",
        f"<main><article>{BODY_HTML}</article><section><h2>Comments</h2><article>{LONG_PARAGRAPH}</article></section></main>",
        f"<div>{BODY_HTML}<h3><b>3</b> Comments</h3><div><p>{LONG_PARAGRAPH}</p></div></div>",
        f"<div>{BODY_HTML}</div><div><article><a href='/x'>A teaser</a></article></div>",
        f"{BODY_HTML}<p><a href='/x'>Imprint</a> | <a href='/y'>Privacy</a></p>",
    ],
)
def test_extracts_only_article_text(page):
    assert LineBlockConfig().extract(page) == ARTICLE_TEXT


def test_preserves_article_links_and_section_about_comments():
    page = f"<article>{BODY_HTML}<h2>Comments</h2><p><a href='/x'>How to write them</a></p></article>"
    assert (
        LineBlockConfig().extract(page)
        == f"{ARTICLE_TEXT}\nComments\nHow to write them"
    )


def test_boilerplate_only_page_yields_empty_text():
    assert (
        LineBlockConfig().extract(
            f"{MENU_HTML}<div class='cookieBanner'>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer>"
        )
        == ""
    )


def test_strips_inline_tags_and_decodes_entities_once():
    page = (
        "<p>  un<b>broken</b>\n\t&amp;lt; &lt;b&gt; &#x1F600; 1 < 2<br>next &#"
        + "9" * 5_000
        + ";</p>"
    )
    assert LineBlockConfig().extract(page) == "unbroken &lt; <b> 😀 1 < 2\nnext �"


def test_content_spans_run_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 0, 200, 90, 4, 0, 0, 0, 30, 0, 0, 0, 150]
    assert LineBlockConfig().stretches(lengths) == [(4, 9), (16, 17)]


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</div>", "<a ", "<!--", "<p x='", "<p>word ", "<b><div>", "<script>"],
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    LineBlockConfig().extract(unit * 20_000)
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&='\" -!px;", "<p>", "</p>", "<article>", "<nav>", "</nav>", "<svg/>"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    text = LineBlockConfig().extract("".join(parts))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = queries.read_table(spark, sample_dir, "pages").collect()
    expected = {
        (
            row.page_id,
            row.url,
            get_article_text(row.html),
            len(get_article_text(row.html)),
        )
        for row in pages
    }
    assert (
        set(map(tuple, queries.extract_main_text(spark, sample_dir).collect()))
        == expected
    )


def test_handles_edge_cases_and_empty_table(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "plain", "old"),
        (2, "plain", "old"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert list(map(tuple, extract_articles(pages).collect())) == [
        (1, ""),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
    ]
    assert extract_articles(pages.limit(0)).count() == 0
