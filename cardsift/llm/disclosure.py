"""Measure how much terms disclose about entities from their co-occurrence in a corpus's distinct documents.

A term t discloses PMI(c; t) = log p(c | t) / p(c) bits about an entity c, whose information content is
IC(c) = -log p(c). Across N documents, the disclosure is at least IC(c) / strictness if and only if

    term_documents <= together * (N / entity_documents) ** (1 - 1 / strictness).

Pairing every entity with every term would be quadratic in document length. Two lossless optimisations avoid that:

* The co-occurrence count ``together`` is at most ``entity_documents``, so each entity has an upper bound
  (``reach``) on the document frequency of any term that can reveal it.
* Entities that occur in exactly the same documents and contexts have identical counts, as do such terms. Both
  are grouped into *equivalence classes*, and only the classes are paired.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log2,
    when,
    xxhash64,
)

from cardsift.frames import materialize
from cardsift.llm.hash_filter import HashFilter
from cardsift.llm.joins import join_lookup

# Prevents floating-point rounding from pruning a term that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for revealing an entity: at least IC / ``strictness`` bits and ``min_documents`` co-occurrences."""

    strictness: float
    min_documents: int
    min_contexts: float


@dataclass(frozen=True)
class Disclosures:
    """Entity and term classes, term occurrences, co-occurrences (``meetings``) and ``revealing`` class pairs."""

    entities: DataFrame
    terms: DataFrame
    occurrences: DataFrame
    meetings: DataFrame
    revealing: DataFrame

    def pairs(self) -> DataFrame:
        """Expand the revealing class pairs to one row per ``term`` and ``entity``."""
        members = self.revealing.join(self.terms, "term_class").join(
            self.entities, "entity_class"
        )
        return members.select(
            "term", "entity", "disclosure", "information", "everywhere"
        )

    def terms_to_mask(self) -> DataFrame:
        """Return ``document``, ``copies`` and the revealing ``terms`` for each document with terms to mask."""
        flags = self.revealing.groupBy("term_class", "term_documents").agg(
            F.max("everywhere").alias("everywhere")
        )
        matches = join_lookup(
            self.meetings,
            self.revealing.select("pair", "together"),
            "pair",
            "together",
            "left_semi",
        )
        matches = matches.select(
            "document", "term_class", lit(True).alias("beside_entity")
        ).distinct()
        candidates = join_lookup(
            self.occurrences.drop("term_documents"),
            flags,
            "term_class",
            "term_documents",
        )
        to_mask = candidates.join(matches, ["document", "term_class"], "left").filter(
            "everywhere OR beside_entity"
        )
        return to_mask.groupBy("document", "copies").agg(
            collect_list("term").alias("terms")
        )


def _entity_classes(mentions: DataFrame, min_documents: int) -> DataFrame:
    """Assign a class to each entity that meets ``min_documents`` by hashing its documents, grouped by context."""
    context_stats = mentions.groupBy("entity", "context").agg(
        count("*").alias("texts"), bit_xor(xxhash64("document")).alias("signature")
    )
    entities = context_stats.groupBy("entity").agg(
        F.sum("texts").alias("entity_documents"),
        bit_xor(xxhash64("signature", "texts")).alias("entity_class"),
    )
    return materialize(
        entities.filter(col("entity_documents") >= min_documents), "entities"
    )


def _class_mentions(
    mentions: DataFrame, entities: DataFrame, text_count: int, strictness: float
) -> DataFrame:
    """Return the mentions of one representative entity per class, with its document frequency bound (``reach``)."""
    doc_freq = col("entity_documents")
    classes = entities.groupBy("entity_class", doc_freq).agg(
        F.min("entity").alias("entity")
    )
    classes = classes.withColumn(
        "reach",
        _TOLERANCE_FACTOR * doc_freq * F.pow(text_count / doc_freq, 1 - 1 / strictness),
    )
    return materialize(
        join_lookup(mentions, classes, "entity", "entity_documents").drop("entity"),
        "class-mentions",
    )


def _candidate_terms(
    holders: DataFrame, class_mentions: DataFrame, min_documents: int
) -> DataFrame:
    """Prune terms using only the documents with entities, and return each candidate with a hash of those documents."""
    frequency_bounds = class_mentions.groupBy("document").agg(
        F.max("reach").alias("reach")
    )
    doc_terms = holders.join(frequency_bounds, "document", "left").select(
        "reach",
        when(col("reach").isNotNull(), xxhash64("document")).alias("text"),
        "terms",
    )
    terms = (
        doc_terms.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            count("*").alias("at_least"),
            count("text").alias("beside_entities"),
            F.max("reach").alias("reach"),
            bit_xor("text").alias("signature"),
        )
    )
    terms = terms.filter(
        (col("beside_entities") >= min_documents) & (col("at_least") <= col("reach"))
    )
    return materialize(terms.select("term", "reach", "signature"), "suspect-terms")


def _term_classes(candidates: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Assign a class to each candidate term whose corpus-wide document frequency is at most ``reach``."""
    doc_freqs = doc_terms.groupBy("term").agg(count("*").alias("term_documents"))
    terms = candidates.join(doc_freqs, "term").filter("term_documents <= reach")
    term_class = xxhash64("signature", "term_documents").alias("term_class")
    return materialize(terms.select("term", "term_documents", term_class), "terms")


def _find_revealing_pairs(
    cooccurrences: DataFrame, text_count: int, thresholds: Thresholds
) -> DataFrame:
    pairs = cooccurrences.groupBy(
        "pair", "entity_class", "term_class", "entity_documents", "term_documents"
    ).agg(
        count("*").alias("together"),
        (count_distinct("context") >= thresholds.min_contexts).alias("everywhere"),
    )
    information = log2(text_count / col("entity_documents"))
    disclosure = information + log2(col("together") / col("term_documents"))
    pairs = pairs.filter(col("together") >= thresholds.min_documents)
    pairs = pairs.filter(
        (information > 0) & (disclosure * thresholds.strictness >= information)
    )
    return materialize(
        pairs.withColumns({"disclosure": disclosure, "information": information}),
        "revealing-pairs",
    )


def measure_disclosure(
    holders: DataFrame,
    find_uses: Callable[[HashFilter], DataFrame],
    text_count: int,
    thresholds: Thresholds,
) -> Disclosures:
    """Find all revealing term-entity pairs in a corpus of ``text_count`` distinct documents.

    ``holders`` is a materialized DataFrame of the documents that contain entities, with columns ``document``,
    ``mentions`` (``entity``, ``context``) and ``terms``. ``find_uses`` takes a Bloom filter and returns
    ``document``, ``copies`` and the ``terms`` that pass it, for the whole corpus.
    """
    mentions = holders.select("document", inline("mentions"))
    entities = _entity_classes(mentions, thresholds.min_documents)
    class_mentions = _class_mentions(
        mentions, entities, text_count, thresholds.strictness
    )
    candidates = _candidate_terms(holders, class_mentions, thresholds.min_documents)

    doc_terms = materialize(
        find_uses(HashFilter.of(candidates, xxhash64("term"))), "term-uses"
    )
    doc_terms = doc_terms.select("document", "copies", explode("terms").alias("term"))
    terms = _term_classes(candidates, doc_terms)
    occurrences = materialize(
        join_lookup(doc_terms, terms, "term", "term_documents"), "occurrences"
    )

    class_occurrences = occurrences.select(
        "document", "term_class", "term_documents"
    ).distinct()
    pairs = class_mentions.join(class_occurrences, "document").filter(
        "term_documents <= reach"
    )
    pairs = pairs.withColumn("pair", xxhash64("entity_class", "term_class"))
    return Disclosures(
        entities,
        terms,
        occurrences,
        pairs,
        _find_revealing_pairs(pairs, text_count, thresholds),
    )
