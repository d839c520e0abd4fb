"""Tests for the card parser's tag cache, which is shared across pages. All HTML is synthetic."""

from hirelake.sources import markup
from tests.support import make_listing_page


def test_parsed_tags_are_cached_across_pages(monkeypatch):
    for title in ("Dev", "QA"):
        markup.find_cards(make_listing_page(title))
    monkeypatch.delattr(markup, "_meaning")
    assert [
        card["job_title"] for card in markup.find_cards(make_listing_page("a", "b"))
    ] == ["a", "b"]


def test_tag_cache_is_bounded_and_skips_long_tags():
    links = [f'<a class="itag" href="/{n}">' for n in range(10_000)]
    links.append(f'<a class="itag" href="/{"x" * 1000}">')
    page = '<h3 class="imt-3">Dev</h3>' + "".join(f"{link}Go</a>" for link in links)
    assert markup.find_cards(page)[0]["skills"] == ["Go"] * len(links)
    assert (
        len(markup._TAG_CACHE) <= markup._MAX_CACHED_TAGS
        and links[-1] not in markup._TAG_CACHE
    )
