"""Test card extraction and crawl stop detection on synthetic HTML, including malformed markup."""

from collections import defaultdict
from hashlib import md5
from html.parser import HTMLParser
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.plans import queries
from hirelake.sources import pages
from hirelake.sources.helpers import per_row
from hirelake.sources.markup import find_cards
from hirelake.sources.tables import read_table
from hirelake.streaming.queries import stream_crawl_health
from tests.support import (
    assert_rows,
    day,
    create_df,
    make_listing_page,
    parametrize_input_tables,
)


class TreeBuilder(HTMLParser):
    """Independent reference parser that builds a full tree with the standard library's tokenizer."""

    def __init__(self, page):
        super().__init__()
        self.path = [{"name": "", "children": []}]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        classes = next(
            (value or "" for key, value in attrs if key == "class"), ""
        ).split()
        node = {
            "name": tag,
            "classes": classes,
            "children": [],
            "parent": self.path[-1],
        }
        self.path[-1]["children"].append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_startendtag(self, tag, attrs):
        depth = len(self.path)
        self.handle_starttag(tag, attrs)
        del self.path[depth:]

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node["name"] == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, text):
        if self.path[-1]["name"] not in ("script", "style"):
            self.path[-1]["children"].append(text)


def iter_descendants(node):
    for child in node["children"]:
        yield child
        if isinstance(child, dict):
            yield from iter_descendants(child)


def select(node, tag, css_class):
    elements = (child for child in iter_descendants(node) if isinstance(child, dict))
    return [
        element
        for element in elements
        if element["name"] == tag and css_class in element["classes"]
    ]


def text_of(node):
    return "".join(
        child for child in iter_descendants(node) if isinstance(child, str)
    ).strip()


def parse_cards_reference(page):
    return [
        {
            "job_title": text_of(title),
            "company": next(
                map(text_of, select(title["parent"], "a", "text-rich-grey")), None
            ),
            "salary": next(
                map(text_of, select(title["parent"], "div", "salary")), None
            ),
            "skills": list(map(text_of, select(title["parent"], "a", "itag"))),
        }
        for title in select(TreeBuilder(page).path[0], "h3", "imt-3")
    ]


HTML_FRAGMENTS = [
    *("<div>", "</div>", "<div/>", "<p>", "</p>", "<br>", "</br>"),
    *("</a>", "</h3>", "</H3 >", "</b>"),
    '<h3 class="x imt-3">',
    "<H3 CLASS=imt-3>",
    "<h3 data-tip='a > b' class = 'imt-3'>",
    '<h3 class="imt-30 IMT-3">',
    '<h3 title="class=imt-3">',
    '<h2 class="imt-3">',
    '<a class="text-rich-grey">',
    '<a href=/x class="itag\ttext-rich-grey">',
    '<a class="itag">',
    '<div class="salary">',
    *(
        '<a class="itag"/>',
        "<h3 class='imt-3' />",
        "<a class=itag href=/x/>",
        "<script/>",
    ),
    '<!-- <h3 class="imt-3"> -->',
    '<script>"<h3 class=imt-3>"</script>',
    "<style>a > b {}</style>",
    "<!DOCTYPE html>",
    *("Dev", " ", "\n", "&amp;", "&nbsp;", "&#7879;", "R&D ", "a < b", ">"),
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_find_cards_matches_reference_on_arbitrary_markup(fragments):
    page = "".join(fragments)
    assert find_cards(page) == parse_cards_reference(page)


@pytest.mark.parametrize("ending", ['<a class="ita', "<!-- Ops", "<script>Ops"])
def test_truncated_markup_is_excluded_from_text(ending):
    assert [
        card["job_title"] for card in find_cards(f"<h3 class=imt-3>Dev{ending}")
    ] == ["Dev"]


def test_deep_nesting_and_unmatched_end_tags_parse_in_linear_time():
    page = "<i>" * 100_000 + "</b>" * 100_000 + "<h3 class=imt-3>Dev"
    assert len(find_cards(page)) == 1


def test_oversized_numeric_entity_is_left_as_text():
    entity = f"&#{'9' * 5000};"
    assert find_cards(f"<h3 class=imt-3>{entity}")[0]["job_title"] == entity


def parse_pages_reference(folder):
    """Yield ``(run_ts, page_no, cards)`` for each page in order; ``cards`` is ``None`` for failed pages."""
    table = pq.read_table(f"{folder}/crawl_pages.parquet")
    for page in sorted(table.to_pylist(), key=itemgetter("run_ts", "page_no")):
        failed = (
            page["html"] is None
            or page["http_status"] is None
            or page["http_status"] >= 400
        )
        cards = (
            None
            if failed
            else list(map(as_fields, parse_cards_reference(page["html"])))
        )
        yield page["run_ts"], page["page_no"], cards


def as_fields(found):
    found["skills"] = ", ".join(found["skills"]) if found["skills"] else None
    fields = ["N/A" if text is None else text for text in found.values()]
    return md5(f"{fields[0]}_{fields[1]}".encode()).hexdigest(), *fields


@parametrize_input_tables("generated", "awkward")
def test_extract_job_cards(spark, folder):
    expected = [
        (run_ts, page_no, card_no, *fields)
        for run_ts, page_no, cards in parse_pages_reference(folder)
        for card_no, fields in enumerate(cards or [], 1)
    ]
    assert_rows(queries.extract_job_cards(spark, folder), expected)


@parametrize_input_tables("generated", "awkward")
def test_crawl_health(spark, folder):
    daily_counts = defaultdict(lambda: np.zeros(7, int))
    for run_ts, _, cards in parse_pages_reference(folder):
        missing_counts = [
            sum(fields[i] == "N/A" for fields in cards or []) for i in (2, 3, 4)
        ]
        daily_counts[run_ts.date()] += [
            1,
            cards is None,
            cards == [],
            len(cards or []),
            *missing_counts,
        ]
    expected = [(date, *counts.tolist()) for date, counts in daily_counts.items()]
    assert_rows(stream_crawl_health(spark, folder), expected)


@pytest.fixture
def crawls(spark):
    return create_df(
        spark,
        "crawl_pages",
        [
            (day(0), 1, "u", 200, make_listing_page("a", "a")),
            (day(0), 2, "u", 503, make_listing_page("error page")),
            (day(0), 3, "u", None, make_listing_page("no status")),
            (day(0), 5, "u", 399, make_listing_page("b")),
            (day(0), 6, "u", 200, ""),
            (day(0), 7, "u", 200, make_listing_page("too late")),
            (day(0), 8, "u", 200, None),
            (day(0), 9, "u", 200, "<p>Nothing</p>"),
            (day(1), 1, "u", 200, make_listing_page("c")),
            (day(2), 1, "u", 404, None),
        ],
    )


def test_crawl_stops_only_at_empty_page(crawls):
    assert_rows(
        pages.extract_crawled_cards(crawls).select("job_title"),
        [("a",), ("a",), ("b",), ("c",)],
    )


def test_stop_report(crawls):
    assert_rows(
        pages.build_stop_report(crawls),
        [
            (day(0), 6, 8, 3, 3, 1),
            (day(1), None, 1, 0, 1, 0),
            (day(2), None, 1, 1, 0, 0),
        ],
    )


def test_per_row_limits_live_python_objects(spark):
    class TrackedResult(dict):
        alive = 0

        def __del__(self):
            TrackedResult.alive -= 1

    def make_result(number):
        TrackedResult.alive += 1
        return TrackedResult(number=number, alive=TrackedResult.alive)

    result_col = per_row(
        make_result, pa.struct({"number": pa.int64(), "alive": pa.int64()}), F.col("id")
    )
    rows = (
        spark.range(1001, numPartitions=1)
        .select("id", result_col.alias("result"))
        .collect()
    )
    assert (
        [row.result.number for row in rows]
        == [row.id for row in rows]
        == list(range(1001))
    )
    assert max(row.result.alive for row in rows) < 100


@pytest.mark.parametrize(
    ("chosen", "most_bytes"), [(None, 5_000_000), ("1m", 1_500_000)]
)
def test_parse_pages_limits_arrow_batch_size(spark, monkeypatch, chosen, most_bytes):
    def measure_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    batch_bytes_udf = F.arrow_udf(measure_batch_bytes, "bigint")
    monkeypatch.setattr(
        pages, "per_row", lambda func, result_type, body: batch_bytes_udf(body)
    )
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    pages_df = session.range(900, numPartitions=3).selectExpr(
        "1 AS run_ts",
        "id AS page_no",
        "200 AS http_status",
        "repeat('x', 50000 + id) AS html",
    )
    assert pages.parse_pages(pages_df).agg(F.max("cards")).first()[0] < most_bytes
