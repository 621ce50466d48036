"""Detect licences by the digest of their canonical form.

Text is normalised for case and spelling, and stripped of punctuation, list and comment markers, copyright statements
and the holders they name. The result is hashed and joined to the digests of known licence texts. This is done for the
whole document, each paragraph, each line and each *section*: a run of paragraphs whose prefix and suffix match those
of known licence texts. This covers licence files, file headers and one-line notices.
Licence text that was substantively changed, or is only quoted within a sentence, is not detected.
"""

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cardsift.frames import broadcast_if_small, create_local_df
from cardsift.llm.copyrights import split_copyright
from cardsift.llm.hash_filter import HashFilter
from cardsift.llm.license_texts import iter_license_texts
from cardsift.llm.texts import apply_text_udf

# Canonical spellings for licence matching. Stop words map to the empty string.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "owner": "holder",
    "owners": "holders",
    "https": "http",
    "&": "and",
    "released": "licensed",
    "distributed": "licensed",
    "the": "",
    "a": "",
    "version": "",
    "v": "",
    "v2": "2",
    "v3": "3",
}
EQUIVALENT_PHRASES = {
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "share alike": "sharealike",
    "under terms of": "under",
    **{
        f"this {subject} is licensed": "licensed"
        for subject in ("work", "project", "software", "code", "file", "page")
    },
}
# The canonical words before and after each placeholder for the copyright holder's name.
HOLDER_SLOTS = {
    "neither name of": "nor names of",
    "software is provided by": "as is",
    "in no event shall": "be liable",
}
# Generic words allowed in a placeholder, in addition to names from the text's own copyright statements.
HOLDER_WORDS = frozenset(
    "and author authors contributors copyright holder holders its or".split()
)

_HOLDER_SLOT = re.compile(rf"\b({'|'.join(HOLDER_SLOTS)}) ")
_WORD = re.compile(r"[^\W_]+|&")
_LIST_MARKER = re.compile(r"[\W_]*(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
_INNER_MARKER = re.compile(r"[.:;] +[0-9]{1,2}\. ")
_PASSAGES = "array<struct<scope: string, start: long, end: long, digest: binary>>"
_RIGHTS_RESERVED_PHRASE = "all rights reserved"
_EDGE_WORDS = 3

# The start offset, end offset and canonical words of a line or paragraph.
TextSpan = tuple[int, int, str]


def _canonical_words(lowered: str) -> list[str]:
    words = _WORD.findall(lowered)
    return list(filter(None, map(EQUIVALENT_WORDS.get, words, words)))


def _strip_holders(words: str, holder_words: Set[str]) -> str:
    """Remove the contents of each copyright holder placeholder that contains only ``holder_words``."""
    segments, segment_start, position = [], 0, 0
    while slot := _HOLDER_SLOT.search(words, position):
        suffix = HOLDER_SLOTS[slot[1]]
        position = slot.end()
        while (
            not words.startswith(suffix, position)
            and (word := _WORD.match(words, position))
            and word[0] in holder_words
        ):
            position = word.end() + 1
        if words.startswith(suffix, position):
            segments.append(words[segment_start : slot.end()])
            segment_start = position
    return "".join([*segments, words[segment_start:]])


def _digest(words: str, holder_words: Set[str]) -> bytes:
    for phrase, replacement in EQUIVALENT_PHRASES.items():
        if phrase in words:
            words = f" {words} ".replace(f" {phrase} ", f" {replacement} ").strip()
    if any(prefix in words for prefix in HOLDER_SLOTS):
        words = _strip_holders(words, holder_words)
    # "All rights reserved" before a licence is part of the copyright statement, so exclude it from the digest.
    return hashlib.sha256(
        words.replace(f"{_RIGHTS_RESERVED_PHRASE} ", "").encode()
    ).digest()[:16]


def _lines_by_paragraph(text: str) -> tuple[list[list[TextSpan]], Set[str]]:
    """Return the lines with words outside a copyright statement, by paragraph, and the allowed holder words."""
    paragraphs: list[list[TextSpan]] = [[]]
    start = 0
    holder_words = set(HOLDER_WORDS)
    has_qualifier = False
    for line in text.split("\n"):
        lowered, holder_name = line.lower(), ""
        if "copyright" in lowered or "©" in lowered or "(c)" in lowered:
            lowered, holder_name = map(str.lower, split_copyright(line))
            holder_words.update(_canonical_words(holder_name))
        marker = _LIST_MARKER.match(lowered)
        if words := _canonical_words(
            _INNER_MARKER.sub(" ", lowered[marker.end() :] if marker else lowered)
        ):
            paragraphs[-1].append((start, start + len(line), " ".join(words)))
            # A qualifier added to a copyright statement is part of the terms that follow, even after a blank line.
            has_qualifier = (
                bool(holder_name) and paragraphs[-1][-1][2] != _RIGHTS_RESERVED_PHRASE
            )
        elif paragraphs[-1] and not has_qualifier and not _WORD.search(line):
            paragraphs.append([])
        start += len(line) + 1
    return list(filter(None, paragraphs)), holder_words


def _merge_spans(stretches: list[TextSpan]) -> TextSpan:
    return (
        stretches[0][0],
        stretches[-1][1],
        " ".join(words for _, _, words in stretches),
    )


def _prefix_key(words: str) -> str:
    return "<" + " ".join(
        words.removeprefix(f"{_RIGHTS_RESERVED_PHRASE} ").split(" ", _EDGE_WORDS)[
            :_EDGE_WORDS
        ]
    )


def _suffix_key(words: str) -> str:
    return " ".join(words.rsplit(" ", _EDGE_WORDS)[-_EDGE_WORDS:]) + ">"


@dataclass(frozen=True)
class Outlines:
    """The prefix and suffix keys of known multi-paragraph licence texts, and the maximum section length."""

    edges: HashFilter
    max_chars: int

    @classmethod
    def of(cls, catalogue: DataFrame) -> "Outlines":
        def extract_outline(text: str) -> tuple[list[str], int]:
            parts = [_merge_spans(lines)[2] for lines in _lines_by_paragraph(text)[0]]
            return (
                ([_prefix_key(parts[0]), _suffix_key(parts[-1])], sum(map(len, parts)))
                if len(parts) > 1
                else ([], 0)
            )

        outlines = catalogue.select(
            apply_text_udf(
                extract_outline, "edges array<string>, chars long", catalogue["text"]
            ).alias("of")
        )
        edges = outlines.select(explode("of.edges").alias("edge"))
        # Allow twice the length of the longest licence text to leave room for the holder's name.
        return cls(
            HashFilter.of(edges, xxhash64("edge")),
            2 * (outlines.agg(F.max("of.chars")).first()[0] or 0),
        )

    def sections(self, paragraphs: list[TextSpan]) -> Iterator[TextSpan]:
        """Yield multi-paragraph spans that may be a known licence, including a preceding "All rights reserved"."""
        parts = [words for _, _, words in paragraphs]
        prefixes = list(map(_prefix_key, parts[:-1]))
        if matched_keys := set(self.edges.passing(prefixes)):
            suffixes = list(map(_suffix_key, parts))
            matched_keys.update(self.edges.passing(suffixes))
            offsets = [0, *accumulate(map(len, parts))]
            for first in (
                index for index, prefix in enumerate(prefixes) if prefix in matched_keys
            ):
                start = (
                    first - 1
                    if first and parts[first - 1] == _RIGHTS_RESERVED_PHRASE
                    else first
                )
                for last in range(
                    first + 1,
                    bisect_right(offsets, offsets[first] + self.max_chars) - 1,
                ):
                    if suffixes[last] in matched_keys:
                        yield _merge_spans(paragraphs[start : last + 1])


def iter_passages(
    text: str, outlines: Outlines | None = None
) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield ``(scope, start, end, digest)`` for the whole text and each distinct section, paragraph and line span."""
    lines_by_paragraph, holder_words = _lines_by_paragraph(text)
    paragraphs = list(map(_merge_spans, lines_by_paragraph))
    yield "document", 0, len(text), _digest(
        " ".join(words for _, _, words in paragraphs), holder_words
    )
    is_multi_paragraph = len(paragraphs) > 1
    spans_by_scope = {
        "section": (
            outlines.sections(paragraphs) if outlines and is_multi_paragraph else ()
        ),
        "paragraph": paragraphs if is_multi_paragraph else (),
        "line": (
            line for lines in lines_by_paragraph if len(lines) > 1 for line in lines
        ),
    }
    for scope, spans in spans_by_scope.items():
        yield from (
            (scope, start, end, _digest(words, holder_words))
            for start, end, words in spans
        )


def canonical_digest(text: str) -> bytes:
    """Return the digest of the whole text in canonical form."""
    return next(iter_passages(text))[3]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue, with the columns ``license`` and ``text``."""
    return create_local_df(spark, iter_license_texts(), "license string, text string")


def _is_within_sections(match: Column, sections: Column) -> Column:
    def contains_match(section: Column) -> Column:
        is_longer = section.end - section.start > match.end - match.start
        return is_longer & (section.start <= match.start) & (match.end <= section.end)

    return exists(sections, contains_match)


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each id with its sorted ``licenses`` and its ``matches``: ``start``, ``end``, ``scope``, ``license``.

    ``catalogue`` has the columns ``license`` and ``text`` and replaces ``known_licenses``. Entries that are
    null or have no words are skipped, and a text shared by several licences matches them all. Offsets are in
    code points, and matches nested inside a fully matched document or section are dropped. Null and empty texts
    have no licence, and long texts are not truncated. Rows with the same id, including null, are merged into
    one. Other columns are ignored, and empty input gives empty output. Only ids and matches are shuffled.
    """
    catalogue = (
        known_licenses(documents.sparkSession) if catalogue is None else catalogue
    )
    known_digests = catalogue.select(
        "license",
        apply_text_udf(canonical_digest, "binary", catalogue["text"]).alias("digest"),
    )
    known_digests = known_digests.filter(
        col("license").isNotNull() & (col("digest") != lit(canonical_digest("")))
    ).distinct()
    outlines = Outlines.of(catalogue)
    digest_filter = HashFilter.of(known_digests, xxhash64("digest"))

    def find_candidates(text: str) -> list[tuple[str, int, int, bytes]]:
        return [
            passage
            for passage in iter_passages(text, outlines)
            if digest_filter.holds_bytes(passage[-1])
        ]

    passages = apply_text_udf(find_candidates, _PASSAGES, documents[text_column])
    candidates = documents.select(documents[id_column].alias("id"), inline(passages))
    match = struct("start", "end", "scope", "license")
    section = when(col("scope") == "section", match)
    matches = (
        candidates.join(broadcast_if_small(known_digests), "digest")
        .groupBy("id")
        .agg(
            collect_set(match).alias("matches"), collect_set(section).alias("sections")
        )
    )
    # When a whole text matches a licence, a line in it such as "All rights reserved." is not a separate match.
    full_matches = F.filter("matches", lambda match: match.scope == "document")
    outermost = F.filter(
        "matches", lambda match: ~_is_within_sections(match, col("sections"))
    )
    matches = matches.select(
        "id",
        array_sort(
            when(size(full_matches) > 0, full_matches).otherwise(outermost)
        ).alias("matches"),
    )

    ids = documents.select(documents[id_column].alias("document")).distinct()
    result = ids.join(matches, col("document").eqNullSafe(col("id")), "left")
    result = result.withColumn("matches", coalesce("matches", array()))
    licenses = array_sort(array_distinct("matches.license"))
    return result.select(
        col("document").alias(id_column), licenses.alias("licenses"), "matches"
    )
