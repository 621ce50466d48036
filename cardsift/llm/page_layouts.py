"""Generate labelled training pages by rendering corpus paragraphs in randomised site layouts.

A block's label comes from the role it was generated for, so labels never depend on heuristics over the final markup.
Articles, comments and teasers all sample the same paragraphs, and some class names and ids mislead, as on real sites.
"""

import html
import random
from collections.abc import Sequence
from typing import NamedTuple

from cardsift.llm.html_blocks import (
    AMBIGUOUS_WORDS,
    LAYOUT_WORDS,
    TAG_REGIONS,
    WORD_REGIONS,
)


class HtmlFragment(NamedTuple):
    """HTML markup with one label per block, indicating whether that block is main text."""

    markup: str = ""
    labels: tuple[bool, ...] = ()


def _concat_parts(*parts: HtmlFragment) -> HtmlFragment:
    return HtmlFragment(
        "".join(part.markup for part in parts),
        tuple(label for part in parts for label in part.labels),
    )


def _wrap_in_tag(opening_tag: str, *parts: HtmlFragment) -> HtmlFragment:
    markup, labels = _concat_parts(*parts)
    return HtmlFragment(f"<{opening_tag}>{markup}</{opening_tag.split()[0]}>", labels)


class _SyntheticSite:
    """Random site generator. A ``plain`` site has no semantic layout tags, classes or ids, and only short boilerplate."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.paragraphs = paragraphs
        self.plain = self.chance(0.15)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def one_of(self, *options):
        return self.random.choice(options)

    def some(self, factory, max_count: int) -> HtmlFragment:
        return _concat_parts(
            *(factory() for _ in range(self.random.randint(1, max_count)))
        )

    def maybe(self, probability: float, factory) -> HtmlFragment:
        return factory() if self.chance(probability) else HtmlFragment()

    def leaf(
        self,
        tag: str,
        is_main_text: bool = False,
        words: int | None = None,
        link: bool = False,
        sign: str = "",
    ) -> HtmlFragment:
        tokens = self.random.choice(self.paragraphs).split()[
            : words and self.random.randint(1, words)
        ]
        text = html.escape(sign + " ".join(tokens))
        return _wrap_in_tag(
            tag,
            HtmlFragment(f'<a href="/">{text}</a>' if link else text, (is_main_text,)),
        )

    def word(self, region: str) -> str:
        return self.random.choice(WORD_REGIONS[region].split())

    def subject(self) -> str:
        """A name in which a word for a region is only part of a subject, as in ``related-work``."""
        return "-".join(
            self.random.sample([self.one_of(*AMBIGUOUS_WORDS), "subject"], 2)
        )

    def region(self, region: str, *parts: HtmlFragment) -> HtmlFragment:
        tags = [tag for tag, tag_region in TAG_REGIONS.items() if tag_region == region]
        if self.plain or (tags and self.chance(0.4)):
            return _wrap_in_tag("div" if self.plain else self.one_of(*tags), *parts)
        word = self.word(region)
        attribute = self.one_of("class", "class", "id")
        name = self.one_of(word, word, f"{word}-{self.one_of(*LAYOUT_WORDS)}")
        if self.chance(0.3) and (attribute == "class" or word not in AMBIGUOUS_WORDS):
            name = f"brand-{name}"
        return _wrap_in_tag(
            f'{self.one_of("div", "div", "section")} {attribute}="{name}"', *parts
        )

    def links(self) -> HtmlFragment:
        return _wrap_in_tag(
            "ul", self.some(lambda: self.leaf("li", words=4, link=True), 5)
        )

    def menu(self) -> HtmlFragment:
        return self.region("menu", self.links())

    def banner(self) -> HtmlFragment:
        tag = "div" if self.plain else self.one_of("h1", "div")
        site_name = self.leaf(tag, words=3, link=self.plain or self.chance(0.5))
        return self.region("header", site_name, self.maybe(0.5, self.links))

    def footer(self) -> HtmlFragment:
        note = (
            self.leaf("div", words=6, sign="© ")
            if self.plain or self.chance(0.5)
            else self.leaf("p")
        )
        return self.region("footer", self.maybe(0.3, self.links), note)

    def insert(self) -> HtmlFragment:
        """Generate an advert, notice, form or sidebar box containing either inline text or paragraphs."""
        region = self.one_of("advert", "advert", "notice", "form", "sidebar")
        text = (
            self.leaf("b") if self.chance(0.5) else self.some(lambda: self.leaf("p"), 2)
        )
        return HtmlFragment() if self.plain else self.region(region, text)

    def sidebar(self) -> HtmlFragment:
        def build_teaser() -> HtmlFragment:
            heading = self.leaf(
                self.one_of("h1", "h3", "h3"), words=6, link=self.chance(0.5)
            )
            return _wrap_in_tag(self.one_of("article", "div"), heading, self.leaf("p"))

        return self.region(
            "sidebar",
            (
                self.links()
                if self.plain or self.chance(0.4)
                else self.some(build_teaser, 3)
            ),
        )

    def comments(self) -> HtmlFragment:
        container_tag = self.one_of("article", "div", "li", 'div class="comment"')

        def build_comment() -> HtmlFragment:
            author = self.maybe(0.5, lambda: self.leaf("div", words=2))
            return _wrap_in_tag(
                container_tag, author, self.some(lambda: self.leaf("p"), 2)
            )

        heading = self.maybe(0.5, lambda: self.leaf("h2", words=2))
        if self.chance(0.2):
            return _wrap_in_tag(
                'section id="comments"', heading, self.some(lambda: self.leaf("p"), 6)
            )
        return self.region("comments", heading, self.some(build_comment, 6))

    def passage(self, tag: str) -> HtmlFragment:
        """Generate main text: usually a paragraph, otherwise a heading, list, table, quote, caption or link."""
        if self.chance(0.7):
            return self.leaf(tag, True)
        return self.one_of(
            lambda: self.leaf(self.one_of("h2", "h3", tag), True, words=5),
            lambda: _wrap_in_tag(
                self.one_of("ul", "ol"),
                self.some(lambda: self.leaf("li", True, words=20), 3),
            ),
            lambda: _wrap_in_tag(
                "table",
                _wrap_in_tag(
                    "tr", self.some(lambda: self.leaf("td", True, words=3), 3)
                ),
            ),
            lambda: _wrap_in_tag("blockquote", self.leaf("p", True)),
            lambda: _wrap_in_tag(
                "figure",
                self.leaf("figcaption", True, words=8, sign=self.one_of("", "© ")),
            ),
            lambda: self.leaf(self.one_of("pre", tag), True, link=not self.plain),
        )()

    def article(self) -> HtmlFragment:
        tag = self.one_of("p", "p", "p", "div")

        def build_section() -> HtmlFragment:
            section_id = self.one_of(
                self.subject(), self.subject(), "discussion", "subject"
            )
            heading = self.maybe(0.7, lambda: self.leaf("h2", True, words=4))
            heading = _wrap_in_tag("header", heading) if self.chance(0.2) else heading
            opening_tag = f'{self.one_of("section", "div")} id="{section_id}"'
            return _wrap_in_tag(
                opening_tag, heading, self.some(lambda: self.leaf(tag, True), 3)
            )

        def build_content() -> HtmlFragment:
            return (
                build_section()
                if self.chance(0.25) and not self.plain
                else self.passage(tag)
            )

        title = self.maybe(0.9, lambda: self.leaf("h1", True, words=10))
        body = _concat_parts(
            self.leaf(tag, True),
            self.some(
                lambda: _concat_parts(self.maybe(0.15, self.insert), build_content()), 7
            ),
        )
        if self.plain:
            return _wrap_in_tag("div", title, body)
        if title.labels and self.chance(0.25):
            title = _wrap_in_tag(
                "header", title, self.maybe(0.7, lambda: self.leaf("div", words=4))
            )
        body = (
            _wrap_in_tag(f'div class="{self.word("story")}-body"', body)
            if self.chance(0.25)
            else body
        )
        attrs = self.one_of(
            "", "", f' class="post {self.subject()}"', f' id="{self.subject()}"'
        )
        opening_tag = self.one_of(
            f"article{attrs}",
            f"article{attrs}",
            "main",
            f'div class="{self.word("story")}"',
        )
        trailing_parts = self.maybe(0.15, self.footer), self.maybe(0.25, self.comments)
        if opening_tag.startswith("article") and self.chance(0.1):
            trailing_parts = (
                _wrap_in_tag(
                    "section",
                    self.some(lambda: _wrap_in_tag("article", self.leaf("p")), 4),
                ),
            )
        if opening_tag.startswith("article") and self.chance(0.1):
            return _wrap_in_tag(
                "main", title, _wrap_in_tag(opening_tag, body, *trailing_parts)
            )
        return _wrap_in_tag(opening_tag, title, body, *trailing_parts)

    def page(self) -> HtmlFragment:
        if not self.plain and self.chance(0.06):
            form = _wrap_in_tag("form", self.leaf("h1", words=2), self.leaf("p"))
            teaser = self.region(
                "comments",
                _wrap_in_tag("article", self.leaf("h1", words=4), self.leaf("p")),
            )
            return _concat_parts(
                self.maybe(0.5, self.menu),
                self.one_of(form, teaser, HtmlFragment()),
                self.maybe(0.5, self.footer),
            )
        content = _concat_parts(
            self.article(), self.maybe(0.3 * (not self.plain), self.comments)
        )
        has_semantic_tag = content.markup.startswith(("<article", "<main"))
        content = (
            _wrap_in_tag("main", content)
            if content.markup.startswith("<article") and self.chance(0.3)
            else content
        )
        body = _concat_parts(
            *self.random.sample([content, self.maybe(0.5, self.sidebar)], 2)
        )
        header_parts = (
            self.maybe(0.6, self.banner),
            self.maybe(0.8, self.menu),
            self.maybe(0.5, self.insert),
        )
        footer_parts = self.maybe(
            0.15 * has_semantic_tag, lambda: self.leaf("p")
        ), self.maybe(0.8, self.footer)
        wrapper = self.one_of(
            "div", "div", "div", "form", 'div class="content-sidebar-wrap"'
        )
        return _wrap_in_tag(
            "div" if self.plain else wrapper, *header_parts, body, *footer_parts
        )


def render_page(paragraphs: Sequence[str], seed: int) -> HtmlFragment:
    """Render a labelled page from non-blank paragraphs. The output is deterministic for a given seed."""
    return _SyntheticSite(paragraphs, seed).page()
