"""Redaction of personal data and the terms that disclose it (Sánchez and Batet, 2016).

*Entities* are the direct identifiers in a corpus plus any words configured as protected. Masking an entity
is not enough if it can be inferred from other terms. Each term's disclosure is estimated from counts over all
distinct texts (see ``disclosure``). A term that discloses too much is replaced by its nearest safe
generalisation, or redacted if there is none.
"""

import re
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from cardsift.frames import materialize
from cardsift.llm.disclosure import Disclosures, Thresholds, measure_disclosure
from cardsift.llm.hash_filter import HashFilter
from cardsift.llm.identifiers import Span, extract_digits, find_identifiers
from cardsift.llm.joins import join_lookup
from cardsift.llm.texts import replace_spans, apply_text_udf, utf8

REDACTION_MARKER = "[REDACTED]"

_WORD = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_TEXT_FEATURES_SCHEMA = f"spans {_SPANS_SCHEMA}, mentions array<struct<entity: long, context: long>>, terms array<string>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected words, generalisations and disclosure thresholds for sanitisation.

    ``protected`` holds lowercase words to treat as identifiers, and ``broader`` maps a lowercase word to a more
    general term. A term co-occurs with an entity if a text contains both, at any distance. They must co-occur in
    ``min_documents`` distinct texts, since a text and its duplicates are not evidence for redacting that text. A term
    that discloses at least IC (information content) / ``strictness`` is always masked in texts containing the entity.
    It is also masked in all other texts if it co-occurs with the entity in ``min_contexts`` distinct contexts, a
    count that duplicate pages do not affect. A context is the ``window`` words on each side of the entity.
    """

    protected: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    strictness: float = 1.1
    window: int = 8
    min_documents: int = 2
    min_contexts: float = 3.0

    def __post_init__(self):
        if self.strictness < 1:
            raise ValueError("strictness must be at least 1")

    def generalisations(self, term: str) -> list[str]:
        path = [term]
        while (parent := self.broader.get(path[-1])) and parent not in path:
            path.append(parent)
        return path[1:]

    def with_broader(self, terms: set[str]) -> set[str]:
        """Expand the terms with their generalisations, so each occurrence also counts towards broader terms."""
        return (
            terms.union(*map(self.generalisations, terms & self.broader.keys()))
            if self.broader
            else terms
        )

    def entities(self, text: str) -> list[Span]:
        spans = find_identifiers(text)
        if self.protected:
            spans += [
                ("protected", *word.span())
                for word in _WORD.finditer(text)
                if word[0].lower() in self.protected
            ]
        return spans

    def terms(self, text: str, entities: list[Span]) -> set[str]:
        """Return the distinct terms outside the given entity spans, including their generalisations."""
        return self.with_broader(
            set(_WORD.findall(_lowercase_and_mask(text, entities)))
        )


def _lowercase_and_mask(text: str, entities: list[Span]) -> str:
    """Lowercase the text and replace its entities with spaces, preserving character offsets."""
    parts, offset = [], 0
    for _, start, end in sorted(entities, key=lambda span: span[1]):
        if end > offset:
            parts += (text[offset:start], " " * (end - max(start, offset)))
            offset = end
    return "".join([*parts, text[offset:]]).replace("İ", "i").lower()


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _hash_entity(text: str, span: Span) -> int:
    kind, start, end = span
    normalised = (
        extract_digits(text[start:end])
        if kind in ("card", "phone")
        else text[start:end].lower()
    )
    return _hash(f"{kind}:{normalised}")


def _extract_text_features(
    text: str, policy: SanitisationPolicy
) -> tuple[list[Span], list[tuple[int, int]], list[str]] | None:
    """Return a text's entity spans, mentions and terms, or None if it has no entities.

    Each mention pairs an entity hash with a MinHash of the surrounding word bigrams.
    """
    if not (spans := policy.entities(text)):
        return None
    words = list(_WORD.finditer(_lowercase_and_mask(text, spans)))
    bigrams_by_entity: dict[int, set[int]] = {}
    for span in spans:
        index = bisect_left(words, span[1], key=re.Match.start)
        context = [
            word[0]
            for word in words[max(index - policy.window, 0) : index + policy.window]
        ]
        bigram_hashes = bigrams_by_entity.setdefault(_hash_entity(text, span), set())
        bigram_hashes.update(
            _hash(f"{first} {second}") for first, second in zip(context, context[1:])
        )
    mentions = [
        (entity, min(bigram_hashes, default=0))
        for entity, bigram_hashes in bigrams_by_entity.items()
    ]
    return spans, mentions, list(policy.with_broader({word[0] for word in words}))


def _document_key(text: Column) -> Column:
    """Return a content hash to use as the deduplication key for identical texts."""
    return unhex(substring(sha2(utf8(text), 256), 1, 32)).alias("document")


def _deduplicate_by_text(findings: DataFrame, column: str) -> DataFrame:
    return findings.groupBy("document").agg(
        count("*").alias("copies"), F.first(column).alias(column)
    )


def _analyse_disclosures(
    documents: DataFrame, policy: SanitisationPolicy, text_column: str
) -> tuple[DataFrame, Disclosures]:
    """Return the features of distinct texts that contain entities, and the term disclosures for those entities."""
    texts = documents.select(
        _document_key(documents[text_column]), documents[text_column].alias("text")
    )
    features = apply_text_udf(
        partial(_extract_text_features, policy=policy),
        _TEXT_FEATURES_SCHEMA,
        col("text"),
    )
    entity_docs = texts.select("document", features.alias("evidence")).filter(
        col("evidence").isNotNull()
    )
    entity_docs = materialize(
        _deduplicate_by_text(entity_docs, "evidence").select(
            "document", "copies", "evidence.*"
        ),
        "holders",
    )

    def find_term_occurrences(term_filter: HashFilter) -> DataFrame:
        """Return each distinct text's terms that pass the filter, using the stored terms for texts with entities."""
        terms = apply_text_udf(
            lambda text: term_filter.passing(policy.terms(text, [])),
            "array<string>",
            col("text"),
        )
        extracted_terms = _deduplicate_by_text(
            texts.select("document", terms.alias("terms")).filter(size("terms") > 0),
            "terms",
        )
        stored_terms = entity_docs.select(
            "document",
            "copies",
            term_filter.filter_strings(col("terms")).alias("terms"),
        )
        return extracted_terms.join(entity_docs, "document", "left_anti").unionByName(
            stored_terms
        )

    thresholds = Thresholds(
        policy.strictness, policy.min_documents, policy.min_contexts
    )
    return entity_docs, measure_disclosure(
        entity_docs,
        find_term_occurrences,
        texts.select("document").distinct().count(),
        thresholds,
    )


def find_disclosing_terms(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each ``term`` that discloses too much about a hashed ``entity``.

    ``disclosure`` and ``information`` are in bits. ``everywhere`` indicates whether the term is also masked in
    texts without that entity. This report enumerates every term-entity pair, which ``sanitise`` avoids.
    """
    return _analyse_disclosures(documents, policy, text_column)[1].pairs()


def _sanitise_text(
    text: str,
    entities: list[dict] | None,
    revealing: list[str] | None,
    policy: SanitisationPolicy,
) -> tuple[list[Span], str | None]:
    """Return the masked spans and the sanitised text. The text is None if there are no spans."""
    spans = [(span["kind"], span["start"], span["end"]) for span in entities or ()]
    unsafe_terms = {*(revealing or ()), *policy.protected}
    if revealing:
        spans += [
            ("term", *word.span())
            for word in _WORD.finditer(_lowercase_and_mask(text, spans))
            if word[0] in unsafe_terms
        ]

    def get_replacement(kind: str, matched_text: str) -> str:
        if kind not in ("term", "protected"):
            return f"[{kind.upper()}]"
        return next(
            (
                term
                for term in policy.generalisations(matched_text.lower())
                if term not in unsafe_terms
            ),
            REDACTION_MARKER,
        )

    replacements = [
        (start, end, get_replacement(kind, text[start:end]))
        for kind, start, end in spans
    ]
    return spans, replace_spans(text, replacements) if spans else None


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Sanitise each document's full text and add ``personal_data``, the masked spans of the original text.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are ordered by kind (``email``,
    ``ip``, ``card``, ``phone``, ``number``, ``protected``, ``term``), then by start. Identifiers are replaced with a
    placeholder for their kind, such as ``[EMAIL]``, and overlapping spans are masked together. Texts without spans,
    including null and empty ones, are unchanged. Duplicate rows are preserved, but identical texts count once.
    Empty input gives an empty result. Other columns are preserved, but an existing ``personal_data`` column is
    overwritten. Only the texts that change are shuffled.
    """
    entity_docs, disclosures = _analyse_disclosures(documents, policy, text_column)
    changes = entity_docs.select("document", "copies", "spans")
    changes = materialize(
        changes.join(disclosures.terms_to_mask(), ["document", "copies"], "full"),
        "changes",
    )
    may_change = HashFilter.of(changes, xxhash64("document")).may_hold(
        xxhash64("document")
    )

    keyed_docs = documents.select(
        _document_key(documents[text_column]), struct("*").alias("row")
    )
    row = col("row")
    text = col("row")[text_column]
    unchanged_docs = keyed_docs.filter(~may_change).select(
        row.withField("personal_data", array().cast(_SPANS_SCHEMA)).alias("row")
    )
    sanitise_fn = partial(_sanitise_text, policy=policy)
    result = apply_text_udf(
        sanitise_fn,
        f"spans {_SPANS_SCHEMA}, text string",
        text,
        col("spans"),
        col("terms"),
    )
    candidate_docs = join_lookup(
        keyed_docs.filter(may_change),
        changes.hint("merge"),
        "document",
        "copies",
        "left",
    )
    sanitised_row = row.withField(f"`{text_column}`", coalesce("result.text", text))
    candidate_docs = candidate_docs.withColumn("result", result).select(
        sanitised_row.withField("personal_data", col("result.spans"))
    )
    return unchanged_docs.union(candidate_docs).select("row.*")
