"""Single-pass HTML parser that extracts text blocks and hashes every subtree containing text."""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML element categories.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote".split())

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form button select dialog template svg object".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs masthead footer contentinfo sidebar complementary related share social "
    "cookie cookies consent notice alert popup modal newsletter subscribe comment comments".split()
)
# Exceptions to the boilerplate rules: keywords that mark a header as part of the article, and
# keywords that only describe a wrapper's layout, as in "has-sidebar".
ARTICLE_WORDS = frozenset("article content post entry story".split())
LAYOUT_WORDS = frozenset("has with without no layout".split())

LINK_DENSITY_THRESHOLD = 0.7

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
    "option": ("option",),
    "body": ("head",),
}
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?![\w:-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1(?![\w:-])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|\shidden(?:\s+[\w-]+=|=|\s*$)""", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """A block-level element spanning the text blocks from ``first`` to ``stop`` (exclusive).

    ``kind`` is ``furniture`` (boilerplate), ``main``, ``article`` or ``h1`` if marked up as such,
    ``prose`` for paragraph-like elements, and ``container`` otherwise.
    """

    digest: int
    kind: str
    first: int
    stop: int


@dataclass(slots=True)
class _Element:
    name: str
    kind: str
    first: int
    content: list[int] = field(default_factory=list)


class PageOutline:
    """A parsed page, with text ``blocks`` in document order and ``subtrees`` in post-order.

    ``link_blocks`` holds the indices of blocks with high link density.
    A digest covers tag names, nesting and text. It excludes attributes and inline markup, so a menu
    has the same hash whichever entry is highlighted. Malformed HTML is tolerated: unmatched end
    tags are ignored, and unclosed elements are closed with their parents.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self.link_blocks: set[int] = set()
        self._linked_chars, in_link = 0, False
        self._open = [_Element("", "container", 0)]
        self._depths = {}
        parts = _MARKUP_PATTERN.split(html)
        self._texts = [parts[0]]
        for closing_slash, name, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if name and (name := name.lower()) not in INLINE_TAGS:
                self._tag(name, bool(closing_slash), attributes)
                in_link = False
            elif name == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            if text:
                self._texts.append(text)
                self._linked_chars += in_link and len(text.strip())
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        if name in VOID_TAGS:
            if name in ("br", "hr"):
                self._texts.append(" ")
            return
        self._end_block()
        if is_end_tag:
            if self._depths.get(name):
                while self._close() != name:
                    pass
            return
        while self._open[-1].name == "p" or self._open[
            -1
        ].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close()
        if not attributes.endswith("/"):
            self._open.append(
                _Element(name, self._kind(name, attributes), len(self.blocks))
            )
            self._depths[name] = self._depths.get(name, 0) + 1

    def _kind(self, name: str, attributes: str) -> str:
        words = attributes and _WORD_PATTERN.findall(
            " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes))
        )
        words = (
            {word.lower() for word in words} if name not in ("html", "body") else set()
        )
        in_article = self._depths.get("article") or self._depths.get("main")
        is_site_header = (name == "header" or "header" in words) and not in_article
        if (
            name in BOILERPLATE_TAGS
            or is_site_header
            and words.isdisjoint(ARTICLE_WORDS)
        ):
            return "furniture"
        if not words.isdisjoint(BOILERPLATE_WORDS) and words.isdisjoint(LAYOUT_WORDS):
            return "furniture"
        if attributes and name != "body" and _HIDDEN_PATTERN.search(attributes):
            return "furniture"
        if name in ("main", "article", "h1"):
            return name
        return "prose" if name in PROSE_TAGS else "container"

    def _end_block(self) -> None:
        if self._texts:
            text = " ".join("".join(map(_decode_entities, self._texts)).split())
            self._texts.clear()
            if text:
                if (
                    self._linked_chars >= LINK_DENSITY_THRESHOLD * len(text)
                    and self._open[-1].name != "h1"
                ):
                    self.link_blocks.add(len(self.blocks))
                self.blocks.append(text)
                self._open[-1].content.append(_digest(text))
            self._linked_chars = 0

    def _close(self) -> str:
        element = self._open.pop()
        self._depths[element.name] -= 1
        if element.content:
            digest = _digest(f"{element.name}{element.content}")
            self.subtrees.append(
                Subtree(digest, element.kind, element.first, len(self.blocks))
            )
            self._open[-1].content.append(digest)
        return element.name


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{600,};?", "\N{REPLACEMENT CHARACTER}", text))


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
