"""Tests for HTML boilerplate removal. All sites and pages are synthetic."""

from functools import cache
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import made_up_text as made_up
from tests.llm.made_up_text import text
from tests.support import collect_rows
from txrisk.llm.html_lines import extract_page_lines
from txrisk.llm.page_differencing import lcs_mask, extract_main_text
from txrisk.sources.tables import create_small_table

SCHEMA = "url string, html string, expected string"


def make_unstructured_page(site, section, page_id):
    lines = [f"Story {section} {page_id}", text(f"{section}{page_id}", 40)]
    html = f"<div>Welcome to {site}</div><div>All about {section}</div><p>{lines[0]}<p>{lines[1]}<div>Write to us</div>"
    return f"https://{site}/{section}/{page_id}", html, "\n".join(lines)


def make_article_page(site, page_id, *boilerplate, kept=()):
    html = f"<article><h1>Title {page_id}</h1><p>{'<p>'.join([text(page_id, 30), *kept, *boilerplate])}</article>"
    return (
        f"http://{site}/{page_id}?ref=x#top",
        html,
        "\n".join([f"Title {page_id}", text(page_id, 30), *kept]),
    )


def make_site_with_duplicates(site, n_duplicates, stamped):
    url, html, expected = make_unstructured_page(site, "blog", 5)
    suffixes = [[f"Visit {n}"] * stamped for n in range(n_duplicates)]
    duplicates = [
        (f"{url}?v={n}", "<p>".join([html, *suffix]), "\n".join([expected, *suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    return [make_unstructured_page(site, "blog", n) for n in (1, 2, 8, 9)] + duplicates


CASES = {
    "a run of copies": make_site_with_duplicates("same.example", 20, stamped=False),
    "a run of near copies": make_site_with_duplicates(
        "stamped.example", 80, stamped=True
    ),
    "near copies": [
        (f"//bare.example/{n}", f"<p>{text(0, 40)}<p>{n}", f"{text(0, 40)}\n{n}")
        for n in range(12)
    ],
    "templates by section": [
        make_unstructured_page("news.example", section, n)
        for section in ("art", "sport")
        for n in range(12)
    ],
    "two pages": [make_unstructured_page("pair.example", "blog", n) for n in range(2)],
    "template in articles": [
        make_article_page("blog.example", n, "Tell a friend") for n in range(9)
    ],
    "chance in articles": [
        make_article_page("zine.example", n, kept=["A saying"] * (n < 3))
        for n in range(9)
    ],
    "copies": [
        (f"https://mirror.example/{n // 2}", "<p>One<p>Two", "One\nTwo")
        for n in range(12)
    ],
    "no neighbours": [
        (url, "<nav>Menu</nav><p>Write to us", "Write to us")
        for url in ("//lone.example", None, "")
    ],
    "no content": [
        ("https://news.example/art/5x", html, "")
        for html in (None, "", "<html><footer>Only this")
    ],
    "very long": [
        ("https://big.example/", "<p>again" * 100_000, "\n".join(["again"] * 100_000))
    ],
}


@pytest.fixture(scope="module")
def result(spark):
    rows = [(*row, case) for case, pages in CASES.items() for row in pages]
    pages = made_up.with_conflicting_columns(
        create_small_table(spark, rows, f"{SCHEMA}, kind string")
    )
    return collect_rows(extract_main_text(pages, pages_per_block=3))


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_without_boilerplate(result, case):
    rows = [row for row in result if row["kind"] == case]
    assert [row["text"] for row in rows] == [row["expected"] for row in rows]
    assert len(rows) == len(CASES[case]) and made_up.preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a&amp;b &#233;\n\t&lt;i&gt;&nbsp;x</p>", ["a&b é <i> x"]),
        (
            '<title>t</title><script>var a="</p><p>x";</script><!-- <p>y --><P title="a>b">z<style>p{}</style>',
            ["z"],
        ),
        (
            "<p>in<b>line</b> <a href=x>link</a><br>next<li>item",
            ["inline link", "next", "item"],
        ),
        ("<p>1 < 2 &#" + "9" * 5000 + ";<p", ["1 < 2 �"]),
        (
            "<header>Site</header><div><a href=a>Home</a> | <a href=b>Shop</a></div><p>Text",
            ["Text"],
        ),
        (
            '<p class="ad">Buy<p>Text<form>Name<input></form><div hidden>No</div><div class="lead">More',
            ["Text", "More"],
        ),
        (
            '<div class="has-sidebar">Out<article><header><h1 id="ads">Ads</h1></header><aside>No</aside><p>Body'
            '<section id="comments"><article>First!</article></section></article><footer>End',
            ["Ads", "Body"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + '<a b="' * 50_000, ["deep"]),
    ],
    ids=[
        "references",
        "raw text",
        "blocks",
        "broken",
        "menus",
        "furniture",
        "article",
        "hostile",
    ],
)
def test_extracts_text_lines_from_html(html, lines):
    assert extract_page_lines(html)[0] == lines


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    subsequence = list(compress(left, lcs_mask(left, right)))
    right_iter = iter(right)
    assert len(subsequence) == lcs_length(0, 0) and all(
        line in right_iter for line in subsequence
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_table(spark, [], SCHEMA)).count() == 0
