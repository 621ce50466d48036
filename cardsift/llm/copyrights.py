"""Parse copyright statements within a line and extract their years and holders."""

import re

# Lowercase words that can appear within or between holder names.
NAME_PARTICLES = frozenset(
    "affiliates al all and and/or authors by contributors da de del der developers et for its of or other others "
    "present project team the van von".split()
)

_MARKED_COPYRIGHT = re.compile(
    r"©|\b(?:copyright|(?<=\()c\))[\s:]*(?:©|\(c\)|(?=[0-9]{4}|[<\[]))", re.IGNORECASE
)
# Without a symbol or year, "copyright" only matches at the start of a line and when followed by a name.
_UNMARKED_COPYRIGHT = re.compile(
    r"[\W_]*(?P<word>(?i:copyright)):?\s+"
    r"(?!(?i:holders?|owners?|notices?|and|or|laws?|licen[cs]es?|statements?|interest|disclaimer)\b)(?=[^\W\d_a-z])"
)
_TOKEN = re.compile(r"<[^<>]*>\S*|\[[^\[\]]*\]\S*|\([^()]*\)\S*|\S+")
_ABBREVIATION = re.compile(
    r"(?:(?:\w\.)+|(?:dr|mr|mrs|ms|prof|st|[0-9-]+)\.)", re.IGNORECASE
)
_CONTINUATION = re.compile(r"[<(&]|(?:and|or|inc|ltd|llc)\b", re.IGNORECASE)
_PLAIN_WORD = re.compile(r"[^\W\d_]+[,.;:]?")


def _statement_end(line: str, start: int) -> int:
    """Return the end offset of the years and names beginning at ``start``, stopping at a sentence boundary.

    An ordinary lowercase word after a capitalised name means that the last capitalised word began a new sentence.
    """
    end = start
    before_last_capital = None
    prev_word = ""
    for token_match in _TOKEN.finditer(line, start):
        word = token_match[0]
        if prev_word.endswith((".", ";")) and not (
            _ABBREVIATION.fullmatch(prev_word) or _CONTINUATION.match(word)
        ):
            break
        if word[0].isupper():
            before_last_capital = end
        elif (
            before_last_capital
            and _PLAIN_WORD.fullmatch(word)
            and word.rstrip(",.;:") not in NAME_PARTICLES
        ):
            return end if prev_word.endswith(",") else before_last_capital
        end, prev_word = token_match.end(), word
    return end


def split_copyright(line: str) -> tuple[str, str]:
    """Return the line with its copyright statements removed, and the years and holders extracted from them."""
    remaining_parts, attributions, offset = [], [], 0
    marker = _MARKED_COPYRIGHT.search(line)
    if (unmarked := _UNMARKED_COPYRIGHT.match(line)) and not (
        marker and marker.start() <= unmarked.start("word")
    ):
        marker = unmarked
    while marker:
        remaining_parts.append(line[offset : marker.start()])
        offset = _statement_end(line, marker.end())
        attributions.append(line[marker.end() : offset])
        marker = _MARKED_COPYRIGHT.search(line, offset)
    return " ".join([*remaining_parts, line[offset:]]), " ".join(attributions)
