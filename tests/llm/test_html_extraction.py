"""All HTML pages in these tests are synthetic."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from cardsift.llm import queries
from cardsift.llm.crf import ChainModel, marginals
from cardsift.llm.html_blocks import parse_page
from cardsift.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_extractor,
    extract_page_text,
)
from cardsift.llm.page_layouts import render_page
from tests.llm.support import read_rows

FIRST_PARAGRAPH = "The river rose overnight and the lower town was closed to traffic until the morning, the council said."
SECOND_PARAGRAPH = "Engineers will inspect the old bridge today before buses are allowed to cross it again, and schools stay shut."
UNRELATED_PARAGRAPH = "This is a long piece of text that looks like prose, but it belongs to something else on the page entirely."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Flood</h1>"
    f"<div>By a reporter</div></header><p>{FIRST_PARAGRAPH}"
    f'<aside><p>{UNRELATED_PARAGRAPH}</aside><div class="ad-slot">{UNRELATED_PARAGRAPH}</div><p>{SECOND_PARAGRAPH}<section id="comments"><article><p>{UNRELATED_PARAGRAPH}'
    f"<p>{UNRELATED_PARAGRAPH}</article></section></article></main><footer><p>{UNRELATED_PARAGRAPH}</footer>",
    f'<body class="has-sidebar"><div id="topMenu">{MENU}</div><div class="cookie-notice">{UNRELATED_PARAGRAPH}</div>'
    '<div class="post"><h1>Flood</h1>'
    f'<div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div class="sidebar"><p>{UNRELATED_PARAGRAPH}</div>'
    f"<form><label>{UNRELATED_PARAGRAPH}</label></form>",
    f"<div>{MENU}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>© A made-up paper</div>",
    f"<form><main><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p hidden>{UNRELATED_PARAGRAPH}</p><ul><li>{SECOND_PARAGRAPH}</ul></main></form><p>{UNRELATED_PARAGRAPH}",
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_extractor(queries.read_table(spark, data_root / "sf0.01", "pages"))


def test_query_extracts_article_text(spark, tables):
    expected = set()
    for page in read_rows(tables.folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        blocks = (
            re.split("</?(?:p|h1)>", re.sub("<b>|<br>", " ", article[1]))
            if article
            else []
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(map(tuple, queries.page_texts(spark, tables.folder).collect())) == expected
    )


@pytest.mark.parametrize(
    "page", LAYOUTS, ids=["landmarks", "class names", "no markup", "inside a form"]
)
def test_generalises_to_unseen_layouts(model, page):
    assert (
        extract_page_text(page, model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "start, end",
    [("<form>", "</form>"), ('<div class="content-sidebar-wrap">', "</div>")],
)
def test_extracts_article_inside_full_page_wrapper(model, start, end):
    article = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<form><p>Your vote</form><p>{SECOND_PARAGRAPH}</article>"
    page = f"{start}<nav>{MENU}</nav>{article}<aside><article><h1>More</h1><p>{UNRELATED_PARAGRAPH}</article></aside>{end}"
    assert (
        extract_page_text(page, model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("count", [1, 5, 200])
def test_extracts_article_inside_form_regardless_of_comment_count(model, count):
    comments = f'<div class="comment"><p>{UNRELATED_PARAGRAPH}</p></div>' * count
    page = f'<form><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article><div id="comments">{comments}</div></form>'
    assert (
        extract_page_text(page, model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "name",
    ["discussion", "related-work", "binary-search", "side-effects", "legal-history"],
)
def test_keeps_section_with_boilerplate_keyword_in_id(model, name):
    page = f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<section id="{name}"><h2>More</h2><p>{SECOND_PARAGRAPH}</section></article>'
    assert (
        extract_page_text(page, model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\nMore\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "names", ['class="post comments-open"', 'id="social-policy"', 'class="sponsored"']
)
@pytest.mark.parametrize("title", ["h1", "h2"])
def test_keeps_article_regardless_of_class_or_id(model, names, title):
    page = f"<nav>{MENU}</nav><article {names}><{title}>Flood</{title}><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_page_text(page, model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "part, kept",
    [
        ('<h2 id="navigation">{}</h2>', True),
        ("<section><header><h2>{}</h2></header></section>", True),
        ('<pre><span class="comment">{}</span></pre>', True),
        ('<div id="div-gpt-ad-123">{}</div>', False),
        ('<div id="user-comments"><div><p>{}</div></div>', False),
        ('<div id="disqus_thread"><p>{}</div>', False),
        ("<section><article><p>{}</article></section>", False),
    ],
)
def test_separates_article_content_from_nested_boilerplate(model, part, kept):
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{part.format('The old bridge')}<p>{SECOND_PARAGRAPH}</article>"
    assert extract_page_text(page, model) == "\n\n".join(
        ["Flood", FIRST_PARAGRAPH, *["The old bridge"] * kept, SECOND_PARAGRAPH]
    )


def test_inline_elements_do_not_split_blocks_and_hidden_ones_are_dropped(model):
    hidden_markup = (
        '<ins class="adsbygoogle">Buy</ins> <span hidden><span>not</span> shown</span>'
    )
    page = f"<article><p>The <acronym>MP</acronym> <picture><img></picture> {hidden_markup} <my-tag>said</my-tag> so."
    assert extract_page_text(page, model) == "The MP said so."


def test_trained_model_outperforms_prior_on_held_out_layouts(model):
    pages = [
        render_page([FIRST_PARAGRAPH, SECOND_PARAGRAPH, UNRELATED_PARAGRAPH], seed)
        for seed in range(400)
    ]

    def get_expected_text(markup, labels):
        return "\n\n".join(
            block.text
            for block, label in zip(parse_page(markup).blocks, labels, strict=True)
            if label
        )

    def compute_accuracy(candidate):
        return sum(
            extract_page_text(markup, candidate) == get_expected_text(markup, labels)
            for markup, labels in pages
        ) / len(pages)

    assert (
        compute_accuracy(model) > 0.9
        and compute_accuracy(ChainModel(PRIOR_WEIGHTS)) < 0.6
    )


def test_teasers_comments_and_forms_are_not_classified_as_wrapped_articles(model):
    teaser = f"<article><h1>More</h1><p>{UNRELATED_PARAGRAPH}</article>"
    story = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
    assert (
        extract_page_text(f"<div>{story}</div><aside>{teaser}</aside>", model)
        == f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )
    assert extract_page_text(f'<div id="comments">{teaser}</div>', model) == ""
    assert (
        extract_page_text(
            f"<form><h1>Sign in</h1><p>{UNRELATED_PARAGRAPH}</form>", model
        )
        == ""
    )


def test_learns_from_explicit_labels_when_markup_is_ambiguous(spark):
    rng = random.Random(1)

    def make_labelled_page():
        content, boilerplate = (
            [
                " ".join(rng.choices(FIRST_PARAGRAPH.split(), k=rng.randint(3, 20)))
                for _ in range(4)
            ]
            for _ in range(2)
        )
        parts = [
            f"<div>{''.join(f'<{tag}>{text}</{tag}>' for text in texts)}</div>"
            for tag, texts in (("pre", content), ("p", boilerplate))
        ]
        return "".join(rng.sample(parts, 2)), "\n\n".join(content)

    pages = spark.createDataFrame(
        [make_labelled_page() for _ in range(60)], "html string, expected string"
    )
    trained_model = fit_extractor(pages, "expected")
    assert (
        sum(
            extract_page_text(page, trained_model) == expected
            for page, expected in (make_labelled_page() for _ in range(50))
        )
        >= 48
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    paths = np.array(list(product((0, 1), repeat=6)))
    for emission_scores, transition_scores in rng.normal(0, 2, (50, 2, 6)):
        same_label = paths[:, 1:] == paths[:, :-1]
        potentials = np.exp(
            paths @ emission_scores + same_label @ transition_scores[1:]
        )
        weights = {
            f"{prefix}{position}": value
            for prefix, values in (("f", emission_scores), ("b", transition_scores))
            for position, value in enumerate(values)
        }
        assert ChainModel(weights).decode(
            ([f"f{position}"], f"b{position}") for position in range(6)
        ) == list(paths[potentials.argmax()])
        positive_probs, same_label_probs = marginals(
            emission_scores[:, None], transition_scores[:, None]
        )
        assert np.allclose(
            positive_probs[:, 0], potentials @ paths / potentials.sum()
        ) and np.allclose(
            same_label_probs[1:, 0], potentials @ same_label / potentials.sum()
        )


def test_block_parsing_follows_browser_rules():
    page = """<title>a<p></title><script>"</p><p>no"</script><!-- <p>no -->
        <P title="a>b">x &amp;lt; <b>y</b>z<br>1&nbsp;<2
        <p>caf&eacute; &#x1F600;</span></div><svg><text>no</text></svg><table><td>a<td>b</table>end<a href="cut"""
    assert [block.text for block in parse_page(page).blocks] == [
        "x &lt; yz 1 <2",
        "café 😀",
        "a",
        "b",
        "end",
    ]


def test_pathological_pages_are_processed_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>",
        "<a ",
        "<!--",
        '<p a="',
        "</x>",
        "<script>",
        "&#1",
        "1",
        "<",
        "<i hidden>",
        "<nav>x",
    ):
        extract_page_text("&#" + fragment * 50_000, ChainModel(PRIOR_WEIGHTS))
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark, model):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (None, "x"),
        ("", "x"),
        ("<nav>menu</nav>", "x"),
        (long_page, "x"),
        (LAYOUTS[2], None),
        (LAYOUTS[2], None),
    ]
    pages = spark.createDataFrame(rows, "html string, text string")
    texts = [row.text for row in extract_main_text(pages, model).collect()]
    assert (
        texts[:4] == ["", "", "", "\n\n".join([FIRST_PARAGRAPH] * 20_000)]
        and texts[4] == texts[5] != ""
    )
    assert extract_main_text(pages.limit(0), fit_extractor(pages.limit(0))).count() == 0
