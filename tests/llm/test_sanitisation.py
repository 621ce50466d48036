"""All personal data in these tests is synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries, sanitisation
from cardsift.llm.identifiers import KINDS, find_identifiers
from cardsift.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    sanitise,
)
from tests.llm.support import collect_multiset, read_rows


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    " ",
    "-",
    "+1",
    "(555)",
    "1.2",
    "0255",
    "256",
    "4111111111111111",
    "é",
    "😀",
    "٣",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in PATTERNS
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_filler_text(rng):
    return " ".join(f"w{rng.randrange(12)}" for _ in range(10))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_identifiers_match_regex_reference(text):
    assert [
        span for span in find_identifiers(text) if span[0] in KINDS
    ] == reference_spans(text)


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1", "1 ", "@a.b"):
        find_identifiers("@ " + fragment * 200_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_query_reports_all_identifiers_and_no_terms_in_clean_documents(spark, tables):
    findings_by_id = {
        row.doc_id: row
        for row in queries.personal_data_findings(spark, tables.folder).collect()
    }
    for document in read_rows(tables.folder, "documents"):
        spans, row = reference_spans(document["text"] or ""), findings_by_id.pop(
            document["doc_id"]
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialised_spans) and (
            spans or "term" not in row.spans
        )
    assert not findings_by_id


def test_redacts_disclosing_term_even_when_entity_is_absent(make_documents):
    rng = random.Random(1)
    rows = [
        (n, f"{make_filler_text(rng)} Zither ann@example.org {make_filler_text(rng)}")
        for n in range(9)
    ]
    rows += [
        (9, "İ play the ZITHER"),
        *((n, make_filler_text(rng)) for n in range(10, 200)),
    ]
    documents = make_documents(rows)
    [finding] = find_disclosing_terms(documents).collect()
    assert (finding.term, finding.information) == (
        "zither",
        pytest.approx(math.log2(200 / 9)),
    )
    assert finding.disclosure == pytest.approx(
        math.log2((9 / 200) / ((9 / 200) * (10 / 200)))
    )
    expected = [
        (
            n,
            re.sub("(?i)zither", "[REDACTED]", text).replace(
                "ann@example.org", "[EMAIL]"
            ),
        )
        for n, text in rows
    ]
    assert collect_multiset(
        sanitise(documents).drop("personal_data")
    ) == collect_multiset(make_documents(expected))


def test_detects_disclosing_term_at_any_distance_from_entity(make_documents):
    rng = random.Random(3)

    def make_body():
        return " ".join(make_filler_text(rng) for _ in range(40))

    rows = [(n, f"Dear Dr Zither, {make_body()} ann@example.org") for n in range(50)]
    rows += [(n, f"Dear Dr {make_body()}") for n in range(50, 200)]
    documents = make_documents(rows)
    [finding] = find_disclosing_terms(documents).collect()
    assert (finding.term, finding.disclosure) == (
        "zither",
        pytest.approx(math.log2(200 / 50)),
    )
    expected = [
        (n, text.replace("Zither", "[REDACTED]").replace("ann@example.org", "[EMAIL]"))
        for n, text in rows
    ]
    assert collect_multiset(
        sanitise(documents).drop("personal_data")
    ) == collect_multiset(make_documents(expected))


def test_duplicate_passages_do_not_outweigh_distinct_contexts(make_documents):
    rng = random.Random(1)
    passages = [
        f"{make_filler_text(rng)} Zither ann@example.org {make_filler_text(rng)}"
        for _ in range(9)
    ]
    texts = [
        *passages,
        *passages[:1] * 10,
        "Zither",
        *(make_filler_text(rng) for _ in range(200)),
    ]
    expected = [
        text.replace("Zither", "[REDACTED]").replace("ann@example.org", "[EMAIL]")
        for text in texts
    ]
    assert [
        row.text
        for row in sanitise(make_documents(enumerate(texts))).sort("doc_id").collect()
    ] == expected


def test_redacts_boilerplate_term_only_in_documents_with_its_entity(make_documents):
    rng = random.Random(4)
    signature = (
        f"{make_filler_text(rng)} Zither ann@example.org {make_filler_text(rng)}"
    )
    signed_texts = [f"{make_filler_text(rng)} {signature}" for _ in range(30)]
    other_texts = [
        "Zither",
        "Zither bo@example.org",
        *(make_filler_text(rng) for _ in range(300)),
    ]
    expected = [
        text.replace("Zither ann@example.org", "[REDACTED] [EMAIL]")
        for text in signed_texts
    ]
    expected += [text.replace("bo@example.org", "[EMAIL]") for text in other_texts]
    sanitised_df = sanitise(make_documents(enumerate(signed_texts + other_texts))).sort(
        "doc_id"
    )
    assert [row.text for row in sanitised_df.collect()] == expected


def test_terms_are_generalised_as_far_as_needed(make_documents):
    rng = random.Random(2)
    rows = [(n, f"{make_filler_text(rng)} insulin for diabetes") for n in range(5)] + [
        (n, f"{make_filler_text(rng)} for aspirin") for n in range(5, 60)
    ]
    hypernyms = {
        "insulin": "hormone",
        "hormone": "medicine",
        "aspirin": "medicine",
        "diabetes": "illness",
    }
    texts = dict(
        sanitise(
            make_documents(rows), SanitisationPolicy(frozenset({"diabetes"}), hypernyms)
        )
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {
        n: text.replace("insulin for diabetes", "medicine for illness")
        for n, text in rows
    }


def test_near_duplicates_do_not_cause_redaction_in_other_documents(make_documents):
    rows = [
        (
            n,
            f"write to the harbour pilot at bo@example.org about your berth and the tide on day x{n}",
        )
        for n in range(100)
    ]
    rows += [
        (
            100,
            "write to the harbour pilot at noon about your berth and the tide on day one",
        )
    ]
    assert (
        sanitise(make_documents(rows)).filter("doc_id = 100").first().text
        == rows[100][1]
    )


def test_exact_duplicates_do_not_trigger_term_redaction(make_documents):
    rng = random.Random(6)
    duplicate_text = (
        "the harbour pilot guides the tanker at dawn, write to bo@example.org"
    )
    texts = [*[duplicate_text] * 1500, *(make_filler_text(rng) for _ in range(98))]
    sanitised_df = sanitise(make_documents(enumerate(texts))).sort("doc_id")
    assert [row.text for row in sanitised_df.collect()] == [
        text.replace("bo@example.org", "[EMAIL]") for text in texts
    ]


@pytest.mark.parametrize("min_contexts", [1, math.inf])
def test_term_spans_match_brute_force_cooccurrence_reference(
    make_documents, min_contexts
):
    rng = random.Random(7)

    def make_text():
        people = rng.sample(range(40), rng.choice([0, 0, 1, 1, 2, 4]))
        words = [f"p{person}@example.org" for person in people] + [
            f"q{person // 2}@example.org" for person in people
        ]
        words += [
            f"n{person}{suffix}"
            for person in people
            for suffix in "ab"
            if rng.random() < 0.7
        ]
        words += [
            f"n{rng.randrange(40)}a",
            f"r{rng.randrange(300)}",
            *make_filler_text(rng).split(),
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [make_text() for _ in range(300)]
    texts += texts[:40] * 2
    entities = {text: {word for word in text.split() if "@" in word} for text in texts}
    terms = {text: set(text.split()) - entities[text] for text in entities}
    doc_freq = Counter(word for text in entities for word in set(text.split()))
    cooccurrences = Counter(
        (entity, term)
        for text in entities
        for entity in entities[text]
        for term in terms[text]
    )
    entities_by_term = {}
    for (entity, term), count in cooccurrences.items():
        information = math.log2(len(entities) / doc_freq[entity])
        if (
            count >= 2
            and information + math.log2(count / doc_freq[term]) >= information / 1.3
        ):
            entities_by_term.setdefault(term, set()).add(entity)

    def get_expected_spans(text):
        redacted_terms = {
            term
            for term in terms[text] & entities_by_term.keys()
            if min_contexts == 1 or entities_by_term[term] & entities[text]
        }
        return [
            match.span()
            for match in re.finditer(r"\S+", text)
            if match[0] in redacted_terms
        ]

    rows = sanitise(
        make_documents(enumerate(texts)),
        SanitisationPolicy(strictness=1.3, min_contexts=min_contexts),
    ).collect()
    assert len(entities_by_term) > 40 and len(rows) == len(texts)
    for row in rows:
        assert [
            span[1:] for span in row.personal_data if span.kind == "term"
        ] == get_expected_spans(texts[row.doc_id])


def test_repeated_address_list_avoids_term_entity_cross_product(
    make_documents, monkeypatch
):
    original_measure = sanitisation.measure_disclosure
    results = []

    def measure_spy(*args):
        results.append(original_measure(*args))
        return results[-1]

    monkeypatch.setattr(sanitisation, "measure_disclosure", measure_spy)
    rng = random.Random(8)
    address_list = " ".join(f"name{n} user{n}@example.org" for n in range(5000))
    texts = [
        *(f"{make_filler_text(rng)} {address_list}" for _ in range(3)),
        *(make_filler_text(rng) for _ in range(100)),
    ]
    first_row = sanitise(make_documents(enumerate(texts))).filter("doc_id = 0").first()
    assert first_row.text == texts[0].replace(
        address_list, " ".join(["[REDACTED] [EMAIL]"] * 5000)
    )
    assert (
        results[0].meetings.count() < 50 and results[0].occurrences.count() == 3 * 5000
    )


@pytest.mark.parametrize("following", [10, 25, 5000])
def test_masks_phone_number_regardless_of_trailing_digits(following):
    text = "+1 555 555 0100" + " 12" * following
    assert find_identifiers(text) == [("number", 0, len(text))]


def test_handles_edge_case_rows(make_documents):
    long_text = "word " * 200_000
    phone_and_card = "+1 (555) 555-0100 4111111111111111"
    rows = [
        (1, None),
        (2, ""),
        (None, long_text + "10.0.0.1"),
        (4, "10.0.0.2"),
        (4, "10.0.0.2"),
        (5, phone_and_card),
    ]
    documents = make_documents(rows)
    sanitised_df = sanitise(documents.withColumn("personal_data", documents.key))
    expected = [
        (1, None),
        (2, ""),
        (None, long_text + "[IP]"),
        (4, "[IP]"),
        (4, "[IP]"),
        (5, "[NUMBER]"),
    ]
    assert sanitised_df.columns == [*documents.columns, "personal_data"]
    assert collect_multiset(sanitised_df.drop("personal_data")) == collect_multiset(
        make_documents(expected)
    )
    assert sanitise(documents.limit(0)).count() == 0
