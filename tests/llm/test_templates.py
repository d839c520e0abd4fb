"""Tests for boilerplate removal. All sites, malformed markup and user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries, templates
from hirelake.llm.subtrees import PageOutline
from hirelake.llm.templates import extract_main_text, strip_boilerplate
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, create_df

SLOGAN = "News you can use"


def extract_page_text(page_html: str) -> str:
    return strip_boilerplate(PageOutline(page_html), {})[0]


def extract_text_df(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    return extract_main_text(pages_df).select("page_id", "text")


def make_page_without_layout_hints(page_id: int, main_text: str) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    menu = f'<div id="m{page_id}"><a href="/{page_id}">Home</a> <a>Sport</a></div>'
    offer = f"<div><p>Offer {page_id % 4} of the day</p></div>"
    return f"<body>{menu}{offer}<div><p>{main_text}</p></div><p>{SLOGAN}</p></body>"


@pytest.mark.parametrize("broadcast_bytes", [templates.MAX_BROADCAST_BYTES, 0])
def test_boilerplate_removal_is_scoped_to_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    main_texts = [generate_text(n, 40) for n in range(12)] + [
        generate_text("copied", 40)
    ] * 4
    rows = [
        (n, f"http://A.test/{n}", make_page_without_layout_hints(n, text))
        for n, text in enumerate(main_texts)
    ]
    rows += [
        (20 + n, "http://b.test/", f"<p>{SLOGAN}</p><p>Same page</p>") for n in range(5)
    ]
    expected = [
        *enumerate(main_texts),
        *((20 + n, f"{SLOGAN} Same page") for n in range(5)),
    ]
    assert_rows(extract_text_df(spark, rows), expected)


def test_removes_site_wide_divs_from_articles_but_keeps_recurring_paragraphs(spark):
    page_template = (
        "<article><h1>Title {}</h1><div>Print this</div><p>Sources say.</p></article>"
    )
    rows = [(n, "http://a.test/", page_template.format(n)) for n in range(6)]
    assert_rows(
        extract_text_df(spark, rows), [(n, f"Title {n} Sources say.") for n in range(6)]
    )


def test_returns_one_result_per_edge_case_row(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", "bare"),
        (4, "x://a", long_text),
    ]
    expected = [(1, ""), (2, ""), (None, "bare"), (4, long_text)]
    assert_rows(extract_text_df(spark, rows * 2), expected * 2)


def test_extracts_article_text_from_generated_pages(spark, tables_dir):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected_texts = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_table_rows(tables_dir, "pages")
    ]
    result_df = queries.page_texts(spark, tables_dir).select(
        "page_id", "text", "n_chars"
    )
    assert_rows(
        result_df, [(page_id, text, len(text)) for page_id, text in expected_texts]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d\n\te</p><p>f", "abc d e f"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&eacute; 1 < 2", "<p> &amp; éé 1 < 2"),
        ("<title>t</title><SCRIPT>'</p>x'</script><style>s</style><!-- <p>c -->a", "a"),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            "a",
        ),
        (
            '<div class="cookie-notice">c</div><div id=adSlot>x</div><div class="lead">a</div>',
            "a",
        ),
        (
            "x<article><header><h1>a</h1></header>b<div class=comments>c</div></article>y",
            "a b",
        ),
        (
            "<main>a<section id=comments><article>Nice post!</article></section></main>",
            "a",
        ),
        (
            '<div class="has-sidebar"><p title="a > b">a</p><div class="sidebar">s</div></div>',
            "a",
        ),
        ("<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d", "a b c d"),
        ("<form><h1>a</h1><p>b</p><div class=ad>x</div></form>", "a b"),
        ("<main><div>x</div><article>a</article></main>", "a"),
        (
            'a<div hidden>x</div><p style="display: none">y</p><p title="the hidden one">b',
            "a b",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/x>Sport</a></div>See <a href=/>it</a>",
            "See it",
        ),
        ("a<script>cut off", "a"),
        ("a<div class='cut off", "a"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page) == text


def test_deep_nesting_and_unmatched_tags_parse_in_linear_time():
    assert (
        extract_page_text(
            "<div>a" * 30_000 + "</table>" * 30_000 + "<a b='" * 30_000
        ).count("a")
        == 30_000
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["<p>", "</p>", "<div>", "</div>", "<li>", "<td>", "<hr>", " w "]
        )
    )
)
def test_preserves_text_in_malformed_html(fragments):
    assert extract_page_text("".join(fragments)) == " ".join(
        ["w"] * fragments.count(" w ")
    )
