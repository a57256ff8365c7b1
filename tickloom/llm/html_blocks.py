"""Parse HTML into text blocks and compute the shallow features that distinguish content from boilerplate."""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import count
from typing import NamedTuple

import numpy as np

# Page regions, from least to most likely to be main content: boilerplate that may contain its own articles (such as
# comments and teasers), other boilerplate, outside a higher-ranked region, no semantic markup, the main section, the
# article header, and the article body.
APART, FURNITURE, BESIDE, PLAIN, MAIN, ARTICLE_HEADER, ARTICLE = range(7)
# Type of the element that contains a block.
OTHER, PARAGRAPH, HEADING, ITEM = range(4)

FEATURES = (
    "place",
    "link_density",
    "words",
    "box_share",
    "is_heading",
    "is_paragraph",
    "is_item",
    "previous_link_density",
    "next_link_density",
    "previous_words",
    "next_words",
)

# Elements grouped by HTML parsing and rendering behaviour.
_RAW_TEXT = "script style title textarea noscript iframe noembed noframes".split()
_UNSEEN = set("template svg canvas object video audio select datalist button".split())
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_KINDS = (
    dict.fromkeys("p blockquote pre".split(), PARAGRAPH)
    | dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING)
    | dict.fromkeys("li dt dd td th caption figcaption".split(), ITEM)
    | dict.fromkeys(
        "address article aside body center details dialog div dl fieldset figure footer".split(),
        OTHER,
    )
    | dict.fromkeys(
        "form head header hgroup hr html legend main menu nav ol section summary".split(),
        OTHER,
    )
    | dict.fromkeys("table tbody tfoot thead tr ul".split(), OTHER)
)
# Elements that start a layout container (box). Lists, quotations and data tables belong to the enclosing container.
_BOXES = set(
    "article aside body center div footer form header main nav section".split()
)
# Start tags that implicitly close an open element other than <p>.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Keywords in a tag's name, id, class or role that indicate the element's purpose.
_APART_WORDS = set(
    "aside comment comments complementary contentinfo dialog discussion footer nav navigation recommended related "
    "replies reply responses teaser".split()
)
_FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline consent cookie cookies copyright "
    "foot form legal login masthead menu meta modal navbar newsletter notice pager pagination popup promo search "
    "share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_MAIN_WORDS = set("article articlebody content entry main post story".split())
# Class names that describe a state or topic rather than a purpose, such as "has-sidebar" or "tag-cookies".
_NO_PURPOSE = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!(?=--).*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_ENDS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for name in _RAW_TEXT
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncates character references with more digits than any code point, since Python rejects very long integer strings.
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    place: int
    kind: int
    box: int
    words: int
    linked_words: int
    text: str = ""


class _OpenElement(NamedTuple):
    """An open element and the state its children inherit. ``holder`` is the innermost block-level tag."""

    name: str
    holder: str
    box: int
    place: int
    linked: bool
    unseen: bool


def flatten(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in document order. Tolerates malformed markup and runs in linear time."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            builder.close(name)
        elif name not in _RAW_ENDS:
            builder.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_ENDS[name].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks


class _PageBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", "html", 0, PLAIN, False, False)]
        self._depths = Counter()
        self._parts = []
        self._linked_words = 0
        self._boxes = count(1)

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if element.linked:
                self._linked_words += len(text.split())

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            linked_words = min(self._linked_words, len(words))
            context = element.place, _KINDS[element.holder], element.box
            self.blocks.append(
                Block(*context, len(words), linked_words, " ".join(words))
            )
        self._parts, self._linked_words = [], 0

    def open(self, name: str, attributes: str) -> None:
        is_block = name in _KINDS
        if is_block:
            self.end_block()
            while (
                block_tag := self._open[-1].holder
            ) == "p" or block_tag in _IMPLIED_ENDS.get(name, ()):
                self.close(block_tag)
        elif name == "br":
            self.add_text(" ")
        elif name == "a":
            self.close("a")
        if name in _VOID or (name in _UNSEEN and attributes.endswith("/")):
            return
        attr_map = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        parent = self._open[-1]
        is_hidden = (
            name in _UNSEEN
            or "hidden" in attr_map
            or bool(_INVISIBLE_STYLE.search(attr_map.get("style", "")))
        )
        region = (
            _classify_region(name, attr_map, parent.place)
            if is_block or "-" in name
            else parent.place
        )
        in_link = parent.linked or (name == "a" and "href" in attr_map)
        block_tag = name if is_block else parent.holder
        box_id = next(self._boxes) if name in _BOXES else parent.box
        self._open.append(
            _OpenElement(
                name, block_tag, box_id, region, in_link, parent.unseen or is_hidden
            )
        )
        self._depths[name] += 1

    def close(self, name: str) -> None:
        while self._depths[name]:
            if self._open[-1].name in _KINDS:
                self.end_block()
            closed_tag = self._open.pop().name
            self._depths[closed_tag] -= 1
            if closed_tag == name:
                return


def _classify_region(name: str, attr_map: dict[str, str], parent_region: int) -> int:
    if parent_region == APART or name in ("html", "body"):
        return parent_region
    keywords = {name}
    if attr_map:
        # Ignore a heading's id, which is usually generated from its text.
        keys = ("class", "role", "itemprop") + (
            () if _KINDS.get(name) == HEADING else ("id",)
        )
        hints = _NO_PURPOSE.sub("", " ".join(attr_map.get(key, "") for key in keys))
        keywords.update(map(str.lower, _NAME_PART.findall(hints)))
    if name == "main":
        return max(parent_region, MAIN)
    if keywords & _APART_WORDS:
        return APART
    if keywords & _FURNITURE_WORDS:
        return FURNITURE
    if "header" in keywords:
        return ARTICLE_HEADER if parent_region >= MAIN else FURNITURE
    if name == "article":
        return ARTICLE
    return MAIN if parent_region == PLAIN and keywords & _MAIN_WORDS else parent_region


def extract_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return one row of ``FEATURES`` per block of a page. Neighbour features are zero-padded at both ends.

    ``box_share`` is the unlinked word count of a block's container divided by the highest such count on the page,
    excluding words in boilerplate regions.
    """
    region, kind, box_id, words, linked_words = (
        np.array([block[:5] for block in blocks], np.int64).reshape(-1, 5).T
    )
    best_region = region.max(initial=0, where=region != ARTICLE_HEADER)
    region[(region >= PLAIN) & (region <= MAIN) & (region < best_region)] = BESIDE
    box_words = np.bincount(box_id, (words - linked_words) * (region >= PLAIN))
    padded = np.zeros((2, len(blocks) + 2))
    padded[:, 1:-1] = linked_words / words, words
    base_features = [
        region,
        *padded[:, 1:-1],
        box_words[box_id] / box_words.max(initial=1),
    ]
    kind_flags = [kind == HEADING, kind == PARAGRAPH, kind == ITEM]
    return np.array(
        [
            *base_features,
            *kind_flags,
            padded[0, :-2],
            padded[0, 2:],
            padded[1, :-2],
            padded[1, 2:],
        ],
        float,
    ).T
