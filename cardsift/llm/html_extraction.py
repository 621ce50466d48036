"""Extract the main text of web pages by classifying their leaf blocks with a conditional random field (CRF).

The CRF is trained on a bounded sample of pages, with labels derived from an expected-text column. For pages without
expected text, the paragraphs are rendered into synthetic layouts to generate training data (see ``page_layouts``).
"""

import math
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, pmod, xxhash64

from cardsift.frames import materialize
from cardsift.llm.crf import ChainModel, Step, fit_chains
from cardsift.llm.html_blocks import WORD_REGIONS, parse_page
from cardsift.llm.html_features import extract_block_features
from cardsift.llm.page_layouts import render_page
from cardsift.llm.texts import apply_text_udf, utf8

BLOCK_SEPARATOR = "\n\n"
# Initial weights for training, and the fallback model when there is no training data.
PRIOR_WEIGHTS = {
    **{f"in:{region}": -6.0 for region in WORD_REGIONS if region != "story"},
    "lead-article": 4.0,
    "beside-the-article": -4.0,
    "title": 2.0,
    "any:tag:p": 1.0,
    "any:links:2": -2.0,
    "any:links:3": -4.0,
    "any:copyright-sign": -2.0,
    "bond:siblings": 1.5,
    "bond:same-region": 0.5,
}

_PRIOR_STRENGTH = 3e-5
_CHAIN_BLOCKS = 64
_CHAINS = "array<struct<steps: array<struct<features: array<string>, bond: string>>, labels: array<boolean>>>"


def _training_chains(
    html: str, expected: str | None, layouts: int
) -> list[tuple[list[Step], list[bool]]]:
    """Build labelled chains of bounded length from a page, or from ``layouts`` synthetic pages if it is unlabelled."""
    page = parse_page(html)
    if expected is not None:
        expected_blocks = {
            " ".join(part.split()) for part in expected.split(BLOCK_SEPARATOR)
        }
        labelled = [
            (
                extract_block_features(page),
                [block.text in expected_blocks for block in page.blocks],
            )
        ]
    else:
        paragraphs = [block.text for block in page.blocks if not block.link_share]
        seed = xxhash.xxh64_intdigest(html)
        synthetic_pages = [
            render_page(paragraphs, seed + index)
            for index in range(layouts if paragraphs else 0)
        ]
        labelled = [
            (extract_block_features(parse_page(markup)), list(labels))
            for markup, labels in synthetic_pages
        ]
    return [
        (steps[start : start + _CHAIN_BLOCKS], labels[start : start + _CHAIN_BLOCKS])
        for steps, labels in labelled
        for start in range(0, len(steps), _CHAIN_BLOCKS)
    ]


def fit_extractor(
    pages: DataFrame,
    expected_column: str | None = None,
    max_pages: int = 1500,
    max_chains: int = 4000,
    html_column: str = "html",
) -> ChainModel:
    """Train the CRF on about ``max_pages`` labelled pages, using at most ``max_chains`` chains of up to 64 blocks.

    ``expected_column`` contains each page's main text, with blocks separated by blank lines. If it is omitted or
    null, the page's paragraphs are rendered into synthetic layouts, several per page if the sample is small. Pages
    are sampled by content hash. If there is no training text, the model falls back to ``PRIOR_WEIGHTS``.
    """
    expected = (
        pages[expected_column].cast("string")
        if expected_column
        else lit(None).cast("string")
    )
    rows = pages.select(
        utf8(pages[html_column]).alias("html"), expected.alias("expected")
    )
    num_buckets = 1 << 40
    is_sampled = pmod(
        xxhash64("html"), lit(num_buckets)
    ) < num_buckets * max_pages // max(rows.count(), 1)
    sample = materialize(rows.filter(is_sampled).distinct(), "page-sample")
    build_chains = partial(
        _training_chains, layouts=math.ceil(0.8 * max_pages / max(sample.count(), 1))
    )
    chains = sample.select(
        inline(
            apply_text_udf(build_chains, _CHAINS, sample["html"], sample["expected"])
        )
    )
    chains = (
        chains.orderBy(xxhash64("steps", "labels"))
        .limit(max_chains)
        .toArrow()
        .to_pylist()
    )
    labelled = [
        ([(step["features"], step["bond"]) for step in chain["steps"]], chain["labels"])
        for chain in chains
    ]
    return fit_chains(labelled, PRIOR_WEIGHTS, _PRIOR_STRENGTH)


def extract_page_text(html: str, model: ChainModel) -> str:
    """Concatenate the blocks of a single page that the model labels as main text."""
    page = parse_page(html)
    labels = model.decode(extract_block_features(page))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main_text in zip(page.blocks, labels) if is_main_text
    )


def extract_main_text(
    pages: DataFrame, model: ChainModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block (including line breaks and non-breaking spaces)
    is collapsed to one space. Null pages, empty pages and pages without main text produce an empty string. Pages
    are parsed in full with no length or depth limit, and malformed markup is handled on a best-effort basis. Rows
    are processed independently, so duplicates are preserved and empty input produces an empty result. Other columns
    are preserved, but an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_text_udf(
            lambda page: extract_page_text(page, model), "string", pages[html_column]
        ),
    )
