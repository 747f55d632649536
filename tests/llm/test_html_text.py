"""Tests for article text extraction from synthetic HTML pages."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
)
from linkloom.runtime.workspace import create_local_table
from tests.llm.corpora import row_multiset, random_text

BLOCKS = [
    "The title",
    random_text(80, 1),
    "Short.",
    "A heading",
    random_text(60, 2),
    "one",
    "two",
    "The end.",
]
LAYOUT = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>"
STORY = LAYOUT.format(*BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
ASIDE = f"<p>{random_text(150, 3)}</p>"


@pytest.mark.parametrize(
    "page",
    [
        STORY,
        f"<header>Site{MENU}</header><article>{STORY}</article><aside>{ASIDE}</aside><footer>Us",
        f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}<span>Copyright</span></div>",
        f"<table><tr><td>{MENU}<td>{STORY}<td><b>Buy</b> <i>now</i></table>",
        f'<div class="cookie-notice">{ASIDE}</div><main>{STORY}</main>',
        f'<article>{STORY}<section id="comments"><article>{ASIDE * 4}</article></section>',
        f"<article>{STORY}</article><section><h3>Readers say</h3>{ASIDE}</section>",
        "<article>"
        + STORY.replace("<h2>", f'<div class="ad">{ASIDE}</div><form>Mail</form><h2>'),
        "<article><header>" + STORY.replace("</h1>", "</h1><p>By someone</p></header>"),
        f'<form><div class="has-sidebar">{MENU}<div>{STORY}</div><aside>More</aside></div></form>',
        "<div>"
        + STORY.replace("</h1>", "</h1><div>")
        + "</div></div><div><b>A reader</b></div>",
        "<article>"
        + STORY.replace("</h1>", "</h1><div>")
        + "</article><article><p>Read on",
        f'<title>Tab</title><script>a="</p>{ASIDE}"</script><!-- {ASIDE} -->{STORY}<style>p{{}}',
        f'<div>{STORY}<div hidden>{ASIDE}</div><p style="display: none">{random_text(50, 4)}</p></div>',
    ],
    ids=lambda page: page[:30],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_article_text(page) == "\n\n".join(BLOCKS)


def test_keeps_long_text_when_page_is_wrapped_in_form():
    assert extract_article_text(
        f"<form>{ASIDE}</form><footer>Us</footer>"
    ) == random_text(150, 3)
    assert (
        extract_article_text('<div class="ad">Buy now</div><article></article>') == ""
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p> Fish &amp; <b>chi</b>ps\n\tfor&nbsp;&#8364;5,<br>see <a href="/">this</a> &lt;b&gt;'
    assert (
        extract_article_text(f"{page}<br> <br>Next")
        == "Fish & chips for €5, see this <b>\n\nNext"
    )


@pytest.mark.parametrize(
    "page", ["", " ", "<html></html>", MENU, f"<nav>{ASIDE}</nav>"]
)
def test_returns_empty_text_for_page_without_article(page):
    assert extract_article_text(page) == ""


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <br> <h1> <nav> <article> </article> "
            "<main> <form> <header> <svg> <p/> <![x]> <!-- < & &#0; &#xD800; <script> text".split()
        ),
        max_size=30,
    )
)
def test_malformed_html_does_not_raise(fragments):
    extract_article_text("".join(fragments)).encode()


def test_gaussian_smoothing_and_cluster_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]), sigma=1)
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))
    assert cluster_threshold(np.array([0.2, 0, 4, 6, 0.5])) == 2.5
    assert cluster_threshold(np.array([4.0, 5, 6])) < 4


def test_extract_main_text_handles_edge_cases(spark):
    long_page = f"<p>{random_text(50, 1)}" * 5000
    long_text = "\n\n".join([random_text(50, 1)] * 5000)
    text_by_html = {
        None: "",
        "": "",
        "<div>" * 20_000 + "deep": "deep",
        long_page: long_text,
    }
    schema = "page_id BIGINT, html STRING, text INT"
    pages_df = create_local_table(
        spark, [(None, html, 1) for html in text_by_html] * 2, schema
    )
    assert row_multiset(extract_main_text(pages_df), "html", "text") == Counter(
        [*text_by_html.items()] * 2
    )
    assert extract_main_text(create_local_table(spark, [], schema)).collect() == []
