"""Parse HTML into leaf text blocks, with their ancestor elements and region hints from tags and attributes."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that delimit a block. All others, including unknown elements, are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes xmp".split()
)
IGNORED_TAGS = frozenset(
    "template svg select button object audio video canvas datalist".split()
)
# Maps a start tag to the open elements it implicitly closes, because their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Page regions suggested by a tag or by a word in a class, id or role. These are only hints, weighted by the model.
TAG_REGIONS = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "search": "form",
    "dialog": "notice",
}
WORD_REGIONS = {
    "story": "article content entry main post story articlebody",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar topbar",
    "header": "banner header logo masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice paywall popup signup subscribe",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "form login search",
    "comments": "comment comments discussion disqus replies reply respond",
}
# Region keywords that could also be an article's topic.
AMBIGUOUS_WORDS = (
    "advertising alert complementary consent copyright discussion foot form legal navigation notice popular rail "
    "recommended related reply respond search share sharing side social"
).split()
# Words that describe a region's position or shape, as in ``ad-slot``. Any other word may name a topic.
LAYOUT_WORDS = (
    "area bar block body bottom box container inner item left links list page panel posts right section site slot "
    "top wrap wrapper"
).split()

_REGION_OF_WORD = {
    word: region for region, words in WORD_REGIONS.items() for word in words.split()
}
_KNOWN_WORDS = frozenset([*_REGION_OF_WORD, *LAYOUT_WORDS])
# Every alternative can match at end of input, so an unterminated tag costs one scan rather than one per ``<``.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Names such as ``has-sidebar`` or ``tag-social`` describe the element's context or topic, not its region.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:has|no|with|without|tag|category)[-_]", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Hint(NamedTuple):
    """A ``word`` that suggests a ``region``. Its ``source`` is a ``tag``, ``class`` or ``id``, or a ``class-part``
    or ``id-part`` if the name has other words too, as ``binary-search`` has."""

    region: str
    source: str
    word: str


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its visibility (``seen``).

    ``holder`` is the closest block element and ``article`` the closest ``article`` or ``main`` element. Either
    may be the element itself or an ancestor.
    """

    tag: str
    parent: "Element | None"
    hints: frozenset[Hint] = frozenset()
    seen: bool = True
    holder: "Element" = field(init=False)
    article: "Element | None" = field(init=False)

    def __post_init__(self):
        self.holder = (
            self if self.tag in BLOCK_TAGS or not self.parent else self.parent.holder
        )
        self.article = (
            self
            if self.tag in ("article", "main")
            else self.parent and self.parent.article
        )


@dataclass(slots=True)
class Block:
    """A run of text with no nested block elements, and the innermost element that contains all of it."""

    text: str
    element: Element
    link_share: float

    @property
    def tag(self) -> str:
        return self.element.holder.tag


@dataclass
class Page:
    """A parsed page: visible ``blocks`` in document order, and ``elements`` with parents before children."""

    blocks: list[Block]
    elements: list[Element]


def _name_hints(name: str, source: str) -> set[Hint]:
    words = (
        []
        if _DESCRIPTIVE_NAME.match(name)
        else [word.lower() for word in _NAME_WORD.findall(name)]
    )
    source += "" if _KNOWN_WORDS.issuperset(words) else "-part"
    return {
        Hint(_REGION_OF_WORD[word], source, word)
        for word in words
        if word in _REGION_OF_WORD
    }


def _classify_element(tag: str, attributes: str) -> tuple[frozenset[Hint], bool]:
    """Return an element's region hints and whether it is visible."""
    hints = _name_hints(tag, "class") if "-" in tag else set()
    visible = tag not in IGNORED_TAGS
    if tag in TAG_REGIONS:
        hints.add(Hint(TAG_REGIONS[tag], "tag", tag))
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Skip heading ids, which are link anchors that repeat the heading text.
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in HEADINGS
        ):
            hints.update(
                *(
                    _name_hints(part, "id" if name == "id" else "class")
                    for part in value.strip("\"'").split()
                )
            )
        visible &= name != "hidden" and not (
            name == "style" and "display:none" in value.lower().replace(" ", "")
        )
    # An inline advert cannot be labelled separately from its paragraph, so exclude it here.
    is_inline_advert = tag not in BLOCK_TAGS and any(
        hint[:2] == ("advert", "class") for hint in hints
    )
    return frozenset(hints), visible and not is_inline_advert


class _PageParser:
    """A lenient HTML parser that tracks open elements like a browser, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.top = Element("body", None)
        self.page = Page([], [self.top])
        self.open_tags = Counter()
        self.pieces = []
        self.owner = None
        self.link_chars = 0
        self.in_link = False

    def text(self, raw: str) -> None:
        if self.top.seen:
            fragment = (
                html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(fragment)
            if visible_chars := len(fragment.strip()):
                self.link_chars += visible_chars * self.in_link
                self.owner = (
                    self.top if self.owner in (None, self.top) else self.top.holder
                )

    def end_block(self) -> None:
        if self.owner:
            text = " ".join("".join(self.pieces).split())
            self.page.blocks.append(
                Block(text, self.owner, self.link_chars / len(text))
            )
        self.pieces, self.owner, self.link_chars = [], None, 0

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.top = self.top.tag, self.top.parent
            self.open_tags[closed_tag] -= 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self.top.tag not in IGNORED_TAGS and self.top.holder.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(self.top.holder.tag)
            if self.top.seen:
                self.end_block()
        elif tag == "br":
            self.text(" ")
        self.in_link |= tag == "a" and "href" in attributes.lower()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag not in BLOCK_TAGS and attributes.endswith("/"))
        ):
            return
        hints, visible = _classify_element(tag, attributes)
        # Inside preformatted text, classes such as ``comment`` are only for syntax highlighting.
        hints = frozenset() if self.open_tags["pre"] else hints
        # Track an inline element only if it has hints, is hidden, or its end tag could wrongly close a tracked one.
        if tag in BLOCK_TAGS or hints or not visible or self.open_tags[tag]:
            self.top = Element(tag, self.top, hints, self.top.seen and visible)
            self.page.elements.append(self.top)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag not in BLOCK_TAGS
        if self.open_tags[tag]:
            self.close(tag)
            if tag in BLOCK_TAGS and self.top.seen:
                self.end_block()


def parse_page(page_html: str) -> Page:
    """Parse an HTML page into blocks, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(page_html, position):
        if markup.start() > position:
            parser.text(page_html[position : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_END[tag].search(page_html, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.text(page_html[position:])
    parser.end_block()
    return parser.page
