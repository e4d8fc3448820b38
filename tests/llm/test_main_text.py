"""Tests for main text extraction on synthetic pages with known article content."""

import html
import re

import pytest

from moodtide.llm import queries
from moodtide.llm.main_text import extract_main_text
from tests.llm.corpora import assert_rows, build_pages, generate_text, stored_rows

ONE, TWO, THREE, NOISE = (
    f"{generate_text(seed, 15)}, {generate_text(-seed - 0.5, 15)}, {generate_text(seed + 9, 9)}."
    for seed in range(4)
)
LINKS = "".join(
    f"<li><a href='/{n}'>{generate_text(n, 6)}, and more</a>" for n in range(12)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p>"

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header><h1>Title</h1></header>{ARTICLE_HTML}"
        f"<aside>{NOISE}</aside><footer>{NOISE}</footer></article><footer>{NOISE}</footer>",
        ["Title", ONE, TWO],
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>All ours, 2020</div>",
        [ONE, TWO],
    ),
    "longer comments": (
        f"<div class=post>{ARTICLE_HTML}</div><div id='readerComments'>{f'<article><p>{NOISE}</article>' * 9}</div>",
        [ONE, TWO],
    ),
    "classes that only describe the article": (
        f"<div class=page-with-sidebar><article class='post hasComments tag-social category-ads'>{ARTICLE_HTML}</article>"
        f"</div><div class=sidebar>{f'<p>{NOISE}' * 9}</div>",
        [ONE, TWO],
    ),
    "microdata": (
        f"<div itemprop=articleBody>{ARTICLE_HTML}</div><div itemprop=comment>{f'<p>{NOISE}' * 9}",
        [ONE, TWO],
    ),
    "furniture inside": (
        f"<main><p>{ONE}<div class='top ad-slot'>{NOISE}</div><form><p>{NOISE}</form><p hidden>{NOISE}"
        f"<div role=alert>{NOISE}</div><p style='display: none'>{NOISE}<p class=reading>{TWO}</main>",
        [ONE, TWO],
    ),
    "split over siblings": (
        f"<h1>Title</h1><div><div>{ARTICLE_HTML}</div></div><div><ul>{LINKS}</ul></div><div><p>{THREE}</div><p>{ONE}",
        ["Title", ONE, TWO, THREE, ONE],
    ),
    "sections, lists and tables": (
        f"<article><section>{ARTICLE_HTML * 3}</section><section><h2 id=related-work>Head</h2><ul><li>a<li>b</ul>"
        "<table><tr><td>c<td>d<tr><td><a href=x>e</a></table></section></article>",
        [ONE, TWO] * 3 + ["Head", *"abcde"],
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br>{TWO}</table>",
        [f"{ONE} {TWO}"],
    ),
    "form around the page": (
        f"<form><div class=has-sidebar><h1>Title</h1>{ARTICLE_HTML}</div></form>",
        ["Title", ONE, TWO],
    ),
    "markup and references": (
        "<title>No</title><STYLE>p{}</STYLE><article><P title='a>b'> x <b>&amp;lt;\n y<i>z</b> &#x1F600;&nbsp;1 < 2"
        "<script>s='</p><p>no'</script><!-- <p>no --><p>cut <a href='",
        ["x &lt; yz 😀 1 < 2", "cut"],
    ),
    "tie": ("<article>first</article><article>other</article>", ["first"]),
    "only furniture": (
        f"<nav>{NOISE}</nav><ul>{LINKS}</ul><div class=cookie-notice>{NOISE}</div>",
        [],
    ),
    "no markup": ("plain  text", ["plain text"]),
    "very long": (f"<article>{ARTICLE_HTML * 5000}", [ONE, TWO] * 5000),
    "very deep": (
        f"{'<div><b>' * 30_000}{ARTICLE_HTML}{'</i>' * 30_000}{'<a ' * 50_000}",
        [ONE, TWO],
    ),
    "endless reference": (f"a &#{'9' * 5000}; b", ["a \ufffd b"]),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, name, page_html)
        for page_id, (name, (page_html, _)) in enumerate(LAYOUTS.items())
    ]
    return {
        row.url: row.text
        for row in extract_main_text(build_pages(spark, rows)).collect()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(extracted, layout):
    assert extracted[layout].split("\n\n") == (LAYOUTS[layout][1] or [""])


def test_main_texts_query_returns_each_sample_article(spark, data_dir):
    expected = []
    for page_id, url, page_html in stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.main_texts(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None), (None, "u", ""), (2, "u", "<p>é😀"), (2, "u", "<p>é😀")]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "é😀", 2),
        (2, "u", "é😀", 2),
    ]
    assert_rows(extract_main_text(build_pages(spark, rows)), expected)
    assert_rows(extract_main_text(build_pages(spark, [])), [])
