"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import random
import re
import time

import pytest

from earshot.llm import plans
from earshot.llm.main_text import extract_main_text, extract_article_text
from earshot.llm.page_tree import parse_page
from earshot.sources.tables import read_table
from tests.comparing import data_folder
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    to_multiset,
    corpus,
    physical_plan,
    with_clashing_columns,
)

TITLE = "Rivers of the north"
ONE, TWO, THREE = (
    f"The {word} river rises in the hills, crosses the plain, and reaches the sea after a long, slow journey through"
    " forests, fields and towns."
    for word in ("first", "second", "third")
)
NOISE = "Nothing here belongs to the article, although it is long, has commas, and reads like a real sentence, sadly."
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Section, page and topic number {n}</a></li>'
        for n in range(8)
    )
    + "</ul>"
)
BODY = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"


def blocks(page: str) -> list[str]:
    return extract_article_text(parse_page(page)).split("\n\n")


LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1><p>{NOISE}</p></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<aside><p>{NOISE}</p></aside></main><form><p>{NOISE}</p></form><footer><p>{NOISE}</p></footer>"
    ),
    "telling names": (
        f'<div id="cookieNotice"><p>{NOISE}</p></div><div class="post">{BODY}</div>'
        f'<div class="sidebar-content">{f"<p>{NOISE}</p>" * 9}</div>'
    ),
    "more comments than article": (
        f'<div>{BODY}</div><section id="comments"><h2>Views</h2>{f"<article><p>{NOISE}</p></article>" * 30}</section>'
    ),
    "no hints at all": (
        f'<div class="a">{LINKS}</div><div class="b">{NOISE}</div><div class="c">{BODY}</div>'
        f'<div class="d"><div><b>ann</b><p>{NOISE}</p></div><div><b>bob</b><p>{NOISE}</p></div></div>'
        '<div class="e">All rights reserved.</div>'
    ),
    "a long thread without hints": (
        f"<div><header><h1>{TITLE}</h1></header><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>"
        f'<div>{f"<div><div>ann, two days ago</div><p>{NOISE}</p></div>" * 30}</div>'
    ),
    "comments as inner articles": f"<article>{BODY}<section><article><p>{NOISE}</p></article></section></article>",
    "furniture inside the article": (
        f'<article><header><h1><a href="/">{TITLE}</a></h1></header><p>{ONE}</p><div class="ad">{NOISE}</div>{LINKS}'
        f'<p>{TWO}<span class="sponsored">Buy <span>this</span> now</span></p><script>"</article>"</script>'
        f'<p style="display: none">{NOISE}</p><p>{THREE}<button>Share</button></p><a href="/">Next</a></article>'
    ),
    "split between siblings": (
        f'<div>{LINKS}</div><div><h1>{TITLE}</h1></div><div class="part"><div><p>{ONE}</p><p>{TWO}</p></div></div>'
        f'<div>{LINKS}</div><div class="part"><div><p>{THREE}</p></div></div><div>Printed today</div>'
    ),
    "split into sections": (
        f"<article><h1>{TITLE}</h1><section><div><p>{ONE}</p><p>{TWO}</p></div></section><div>{THREE}</div></article>"
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{ONE}<br><br>{TWO}<br>\n<br>{THREE}<tr><td>Printed today</table>"
    ),
    "page inside a form": f'<form><nav>{LINKS}</nav><div class="x">{BODY}</div><footer>{NOISE}</footer></form>',
    "misleading wrapper": (
        f'<body class="menu-open"><div class="layout-sidebar"><div class="tag-social">{BODY}</div>'
        f'<div class="sidebar">{NOISE}</div></div>'
    ),
    "unclosed tags": (
        f'<HEAD><TITLE>a <b> c</TITLE><div class=menu><a href="/">Home</div><DIV title="a > b"><H1>{TITLE}<P><B>{ONE}'
        f"</i></span><!-- <p>no</p> --><p>{TWO}<br><p>{THREE}<a href="
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert blocks(LAYOUTS[layout]) == [TITLE, ONE, TWO, THREE]


TEXT = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
TEASER = '<article><h2><a href="/next">Another story</a></h2><p>It is told elsewhere, and at length.</p></article>'
MISLEADING_LAYOUTS = {
    "unclosed menu": f'<nav><a href="/">Home</a><main><article>{TEXT}</article></main>',
    "unclosed header": f'<header><a href="/">Home</a><div class="content">{TEXT}</div>',
    "unclosed advert": f"<div class=ad/>{NOISE}<article>{TEXT}</article>",
    "unclosed link": f'<a href="/">Home<div class="content">{TEXT}</div>',
    "unclosed inline furniture": f'<label>Search<article><span class="share">Share{TEXT}</article>',
    "unclosed comments": f'<article>{TEXT}</article><div id="comments">{f"<article>{NOISE * 9}</article>" * 3}',
    "comments under a heading": f"<div>{TEXT}<h3>Comments</h3><p>{NOISE}</p><h4>ann</h4><p>{NOISE}</p></div>",
    "counted comments": f"<article>{TEXT}<section><h2>1 Response</h2><div><p>{NOISE}</p></div></section></article>",
    "comments by microdata": f'<div>{TEXT}<div itemprop="comment"><p>{NOISE}</p></div></div>',
    "further reading": f"<article>{TEXT}<h3>Related articles</h3>{LINKS}<h3>Leave a reply</h3>{LINKS}</article>",
    "captioned advert": f'<article><div>Advertisement</div><ins class="adsbyexample">Buy</ins>{TEXT}</article>',
    "a state in the class": f'<article class="post comments-open">{TEXT}</article><div><p>{NOISE}</p></div>',
    "wrapper of two columns": f'<div class="content-sidebar-wrap"><div>{TEXT}</div><p class="sidebar">{NOISE}</div>',
    "article in a widget": f'<nav>{LINKS}</nav><div class="text-widget-container">{TEXT}</div>',
    "article in a bare form": f"<form><div>{TEXT}</div></form>",
    "teasers as articles": f'<div class="story">{TEXT}</div><div>{TEASER * 2}</div>',
    "custom inline element": f"<article>{TEXT.replace('river', '<map-tip>river</map-tip>')}</article>",
    "stray end tags": f"<article>{TEXT.replace('river', 'river</div>')}</article>",
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_only_article_despite_misleading_markup(layout):
    assert blocks(MISLEADING_LAYOUTS[layout]) == [ONE, TWO, THREE]


def test_keeps_section_titled_comments_when_article_continues():
    page = f"<article><p>{ONE}</p><h2>Comments</h2><p>{TWO}</p><h2>Strings</h2><p>{THREE}</p></article>"
    assert blocks(page) == [ONE, "Comments", TWO, "Strings", THREE]


def test_falls_back_to_boilerplate_wrapper_only_without_other_content():
    sidebar = f'<div class="sidebar-container">{f"<p>{NOISE}</p>" * 9}</div>'
    assert blocks(f"<article><p>Ok.</p></article>{sidebar}") == ["Ok."]
    assert blocks(f"<div><p>{ONE}</p></div>{sidebar}") == [ONE]
    assert blocks(sidebar.replace("sidebar", "comments")) == [""]


def test_selects_highest_scoring_container_after_link_density_penalty():
    plain = f"<p>{ONE}</p>" * 2
    few_commas = f"<p>{TWO.replace(',', '')}</p>" * 3
    link_heavy = f'<p><a href="/">{THREE}</a> More</p>' * 6
    assert (
        blocks(
            f'<div class="a">{few_commas}</div><div class="b">{plain}</div><div>{link_heavy}</div>'
        )
        == [ONE] * 2
    )


def test_keeps_short_blocks_inside_article():
    page = (
        f"<nav>{LINKS}</nav><div><h2 id=related-work>Short</h2><p>{ONE}</p><p>Ok.</p><ul><li>a<li>b</ul>loose"
        '<blockquote>Said</blockquote><pre>x  = 1 <span class="comment"># why</span></pre><table><tr><td>1<td>2</table>'
        '<p>See <a href="/">a rather long link</a></p></div>'
    )
    assert blocks(page) == [
        "Short",
        ONE,
        *"Ok.|a|b|loose|Said|x = 1 # why|1|2|See a rather long link".split("|"),
    ]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;lt;b\n\t&#233;&#x1F642;&nbsp; <b>in</b>line<br>1 < 2 &copy; &lt;p&gt;</p><p> </p>"
    assert blocks(page) == ["a&lt;b é🙂 inline 1 < 2 © <p>"]


def test_boilerplate_only_page_returns_empty_text():
    for page in (
        f"<div>{LINKS}</div>",
        f"<form><h1>Sign in</h1><p>{NOISE}</p></form>",
        f"<footer>{NOISE}</footer>",
    ):
        assert blocks(page) == [""]


def test_handles_random_tag_sequences():
    rng = random.Random(1)
    tags = "p div a b h1 li td tr table form article main header br body html x-y script span".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        '<a href="">',
        "<p class=ad>",
        "<",
        "&#",
    ]
    for _ in range(3000):
        page = "".join(
            rng.choices([*fragments, *["word, ", ONE] * 5], k=rng.randrange(14))
        )
        assert all(block == block.strip() for block in blocks(page))


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x</i>",
        "<a href=x>y ",
        "<p>x</p>",
        "<div class=ad>",
        "<a b='",
        "&#9",
    ],
)
def test_long_and_deeply_nested_pages_take_linear_time(piece):
    start_time = time.perf_counter()
    actual = blocks(f"<article><p>{ONE}</p>{piece * 50_000}&#{'9' * 5000};")
    assert actual[0] == ONE and time.perf_counter() - start_time < 10
    assert piece not in ("<div>x", "<p>x</p>") or len(actual) > 50_000


def test_returns_one_row_per_input_row_without_shuffle(spark):
    rows = [(1, None), (2, ""), (None, "just text 🙂"), (3, BODY), (3, BODY)]
    pages = with_clashing_columns(
        corpus(spark, rows, "page_id").selectExpr(
            "page_id", "text AS html", "0 AS text"
        )
    )
    actual = extract_main_text(pages).collect()
    article = "\n\n".join([TITLE, ONE, TWO, THREE])
    expected = {
        (1, "", 0): 1,
        (2, "", 0): 1,
        (None, "just text 🙂", 11): 1,
        (3, article, len(article)): 2,
    }
    assert to_multiset(actual, "page_id", "text", "n_chars") == expected
    assert_clashing_columns_preserved(actual)
    assert extract_main_text(pages.limit(0)).isEmpty()
    assert physical_plan(extract_main_text(pages)).count("Exchange") == physical_plan(
        pages
    ).count("Exchange")


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_expected_text(page: str) -> str:
        parts = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, data_folder("sf0.1"), "pages").collect()
    result_df = plans.page_texts(spark, data_folder("sf0.1"))
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert {row.page_id: row.text for row in result_df.collect()} == {
        row.page_id: extract_expected_text(row.html) for row in pages
    }
