"""Features for the model that separates a page's main content from boilerplate. No single feature is decisive.

Most are relative to the page's *title*, which is detected from structure alone. A form or a class name such as
``comments-open`` means different things depending on whether or not the element contains the title.
"""

from collections import Counter
from typing import NamedTuple

from cardsift.llm.crf import Step
from cardsift.llm.html_blocks import (
    AMBIGUOUS_WORDS,
    HEADINGS,
    Block,
    Element,
    Hint,
    Page,
)

# Hints found on layout wrappers around a whole page or its title.
_WRAPPER_HINTS = {
    ("form", "tag"),
    ("header", "tag"),
    ("header", "class"),
    ("header", "class-part"),
}


class _AncestorContext(NamedTuple):
    """Hints from ancestors that contain the title, plus the hints and count of the ancestors that do not."""

    around: frozenset[Hint] = frozenset()
    within: frozenset[Hint] = frozenset()
    depth: int = 0


def _is_boilerplate_region(element: Element) -> bool:
    """Return whether the element's hints mark a boilerplate region, which would not contain the page title."""
    regions = {
        hint.region
        for hint in element.hints
        if hint[:2] not in _WRAPPER_HINTS and hint.source != "id-part"
    }
    return (
        bool(regions)
        and "story" not in regions
        and element.tag not in ("article", "main", "form")
    )


def _find_title(page: Page) -> Block | None:
    """Return the first ``h1`` of an article, else of a story, falling back to an article's start or any ``h1``."""
    in_boilerplate = {None: False}
    in_story = {None: False}
    in_header = {None: False}
    for element in page.elements:
        regions = {hint.region for hint in element.hints}
        in_boilerplate[element] = element.tag != "main" and (
            in_boilerplate[element.parent] or _is_boilerplate_region(element)
        )
        in_story[element] = in_story[element.parent] or "story" in regions
        in_header[element] = in_header[element.parent] or "header" in regions

    def sort_key(block: Block) -> tuple:
        element, is_h1 = block.element, block.tag == "h1"
        in_content = bool(element.article) or in_story[element]
        return (
            in_boilerplate[element],
            not in_content and in_header[element],
            not is_h1,
            not element.article,
            not in_content,
        )

    candidates = (
        block
        for block in page.blocks
        if block.tag == "h1" or block.element.article or in_story[block.element]
    )
    return min(candidates, key=sort_key, default=None)


def _ancestor_contexts(
    page: Page, title: Block | None
) -> dict[Element | None, _AncestorContext]:
    title_ancestors, element = set(), title and title.element
    while element:
        title_ancestors.add(element)
        element = element.parent
    contexts = {None: _AncestorContext()}
    for element in page.elements:
        around, within, depth = contexts[element.parent]
        if element not in title_ancestors:
            contexts[element] = _AncestorContext(
                around, within | element.hints, depth + (element.holder is element)
            )
        elif element.tag == "main":
            contexts[element] = _AncestorContext()
        else:
            wrapper_hints = {
                hint
                for hint in element.hints
                if hint[:2] in _WRAPPER_HINTS or hint.region == "story"
            }
            contexts[element] = _AncestorContext(
                around
                | (element.hints if _is_boilerplate_region(element) else wrapper_hints)
            )
    return contexts


def _article_relation(article: Element | None, lead_article: Element | None) -> str:
    """Classify a block's nearest article relative to the article that contains the title."""
    if not article:
        return "beside-the-article" if lead_article else "no-article"
    if article is lead_article:
        return "lead-article"
    return (
        "nested-article"
        if (outer := article.parent.article) and outer.tag == "article"
        else "other-article"
    )


def _context_features(context: _AncestorContext, relation: str) -> list[str]:
    features = {relation, f"{relation}:depth:{min(context.depth, 4)}"}
    for region, source, word in context.within:
        features |= {f"in:{region}", f"in:{region}:{source}", f"in:{source}:{word}"}
        if region != "story":
            features |= {
                f"{relation}:in:{source}",
                f"{'everyday' if word in AMBIGUOUS_WORDS else 'technical'}:{source}",
            }
    relation_label = (
        relation
        if relation != "no-article"
        or any(hint.region == "story" for hint in context.around)
        else "untold"
    )
    for region, _, _ in context.around:
        features |= {f"around:{region}", f"around:{region}:{relation_label}"}
    return sorted(features)


def extract_block_features(page: Page) -> list[Step]:
    """Return each block's features and its transition feature from the previous block."""
    title = _find_title(page)
    contexts = _ancestor_contexts(page, title)
    lead_article = title and title.element.article
    prose_chars, feature_cache = Counter(), {}
    for block in page.blocks:
        if all(hint.region == "story" for hint in contexts[block.element].within):
            prose_chars[block.element.holder.parent] += len(block.text) * (
                1 - min(block.link_share, 1)
            )
    total_prose_chars = max(prose_chars.total(), 1)
    position = "before-title" if title else "no-title"
    steps = []
    for prev_block, block in zip(page.blocks[:1] + page.blocks, page.blocks):
        context, parent = contexts[block.element], block.element.holder.parent
        relation = _article_relation(block.element.article, lead_article)
        if (context, relation) not in feature_cache:
            feature_cache[context, relation] = _context_features(context, relation)
        # Surface text features matter little inside the lead article; without an article, they are the only signal.
        scope = "lead" if relation == "lead-article" else "any"
        features = [
            "bias",
            "title" if block is title else f"{scope}:{position}",
            f"{scope}:tag:{block.tag}",
            f"{scope}:length:{min(len(block.text).bit_length(), 10)}",
            f"{scope}:links:{min(int(block.link_share * 3 + 0.5), 3)}",
            f"{scope}:parent-share:{min(int(4 * prose_chars[parent] / total_prose_chars), 3)}",
            *[f"{scope}:ends-a-sentence"] * (block.text[-1] in '.!?…。"”'),
            *[f"{scope}:copyright-sign"] * ("©" in block.text),
            *[
                f"{scope}:heading-in:{hint.region}"
                for hint in sorted(context.within)
                if block.tag in HEADINGS
            ],
            *feature_cache[context, relation],
        ]
        transition = (
            "bond:siblings"
            if prev_block.element.holder.parent is parent
            else "bond:same-region"
        )
        steps.append(
            (
                features,
                (
                    transition
                    if contexts[prev_block.element][:2] == context[:2]
                    else "bond:other-region"
                ),
            )
        )
        position = "after-title" if block is title else position
    return steps
