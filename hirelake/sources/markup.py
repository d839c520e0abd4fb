"""Extract job cards from the HTML of a listing page.

Listing pages are rarely well-formed, so the parser follows two lenient rules: an end tag closes
the nearest open element with that name and all its descendants, and the end of the page closes
any remaining elements. A self-closing tag is an empty element. Unmatched end tags, comments,
scripts and styles are ignored.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# The tag name and CSS class that identify each card field.
_FIELD_MARKERS = {
    ("h3", "imt-3"): "job_title",
    ("a", "text-rich-grey"): "company",
    ("div", "salary"): "salary",
    ("a", "itag"): "skills",
}

# The HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_START, _END, _SELF_CLOSED = range(3)

_MAX_CACHED_TAGS = 4096
_MAX_CACHED_TAG_LENGTH = 256

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""(<(?:
        /[a-z]++>
      | !--.*?(?:-->|\Z)
      | script(?=[\s/>]){_TAG_REST}(?<!/>).*?(?:</script\s*>|\Z)
      | style(?=[\s/>]){_TAG_REST}(?<!/>).*?(?:</style\s*>|\Z)
      | /?[a-z]{_TAG_REST}
      | [!?/][^>]*+>?
    ))""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_TAG_NAME = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*)", re.IGNORECASE | re.ASCII
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")


def find_cards(page: str) -> list[dict]:
    """Return the cards in document order. A card is the parent element of a title heading.

    Company and salary are ``None`` if the card has no matching element; skills is a list.
    """
    tokens = _MARKUP.split(page)
    texts = [_decode_entities(text) if "&" in text else text for text in tokens[0::2]]
    elements_by_field, parent, end = _build_element_tree(tokens[1::2])

    def get_text(element: int) -> str:
        return "".join(texts[element : end[element]]).strip()

    def iter_field_texts(card: int, field: str) -> Iterator[str]:
        elements = elements_by_field[field]
        return map(
            get_text,
            elements[bisect_right(elements, card) : bisect_left(elements, end[card])],
        )

    return [
        {
            "job_title": get_text(title),
            "company": next(iter_field_texts(parent[title], "company"), None),
            "salary": next(iter_field_texts(parent[title], "salary"), None),
            "skills": list(iter_field_texts(parent[title], "skills")),
        }
        for title in elements_by_field["job_title"]
    ]


def _build_element_tree(
    tags: list[str],
) -> tuple[dict[str, list[int]], list[int], list[int]]:
    """Return the elements matching each field, and the parent and end index of every element.

    An element is identified by the 1-based index of its start tag; the document root is 0.
    """
    elements_by_field = {field: [] for field in _FIELD_MARKERS.values()}
    tag_stack, open_counts = [], defaultdict(int)
    page_end = len(tags) + 1
    parent = [0] * page_end
    end = [page_end] * page_end
    current = 0
    for index, (name, kind, fields) in enumerate(map(_TAG_CACHE.__getitem__, tags), 1):
        if kind == _END:
            while open_counts[name]:
                closed_name = tag_stack.pop()
                open_counts[closed_name] -= 1
                end[current] = index
                current = parent[current]
                if closed_name == name:
                    break
        elif name:
            parent[index] = current
            if kind == _START:
                current = index
                tag_stack.append(name)
                open_counts[name] += 1
            else:
                end[index] = index
            if fields:
                for field in fields:
                    elements_by_field[field].append(index)
    return elements_by_field, parent, end


class _TagCache(dict):
    """Bounded cache of parsed short tags, which repeat frequently across a site's pages."""

    def __missing__(self, tag: str) -> tuple[str, int, set[str]]:
        parsed_tag = _meaning(tag)
        if len(tag) <= _MAX_CACHED_TAG_LENGTH:
            if len(self) >= _MAX_CACHED_TAGS:
                self.clear()
            self[tag] = parsed_tag
        return parsed_tag


# Unlike a function wrapped in ``lru_cache``, this can be pickled by value and sent to executors.
_TAG_CACHE = _TagCache()


def _meaning(tag: str) -> tuple[str, int, set[str]]:
    """Parse a tag into its name (empty for void or ignored tags), kind and matching fields."""
    name_match = _TAG_NAME.match(tag)
    if (
        not name_match
        or not tag.endswith(">")
        or (name := name_match[2].lower()) in _VOID_ELEMENTS
    ):
        return "", _START, set()
    if name_match[1]:
        return name, _END, set()
    attributes = _ATTRIBUTE.findall(tag, name_match.end())
    classes = next(
        ("".join(value) for key, *value in attributes if key.lower() == "class"), ""
    )
    markers = {
        (name, token) for token in _decode_entities(classes).split()
    } & _FIELD_MARKERS.keys()
    # A trailing slash in an unquoted attribute value is part of the value.
    is_self_closing = tag.endswith("/>") and not (
        attributes and attributes[-1][-1].endswith("/")
    )
    kind = _SELF_CLOSED if is_self_closing else _START
    return name, kind, {_FIELD_MARKERS[marker] for marker in markers}


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits must not fail the job.
        return text
