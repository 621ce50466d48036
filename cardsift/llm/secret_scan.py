"""Credential detection using a keyword prefilter, anchored regexes and checksum validation.

A single Aho-Corasick pass finds the keywords of all rules. A rule's pattern runs only where one of
its keywords starts, so scan time is linear in the text length. Formats that embed a checksum are
reported only if it is valid, which filters out example tokens and other false positives.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cardsift.llm.texts import replace_spans, apply_text_udf

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = re.sub("[0OIl]", "", _BASE62)
# Bech32 alphabet and generator coefficients (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, verified: boolean>>"


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def ends_in_base62_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload between the prefix and checksum."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def ends_in_hex_crc32(token: str) -> bool:
    """Check that the hex suffix is the little-endian CRC-32 of everything before the last underscore."""
    body, _, checksum = token.rpartition("_")
    return zlib.crc32(body.encode()).to_bytes(4, "little").hex() == checksum


def is_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode_base_n(key, _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(key: str) -> bool:
    """Check that the Bech32 polymod of the human-readable prefix and the data equals 1."""
    prefix, _, data = key.lower().rpartition("1")
    values = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
        *map(_BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    ``pattern`` is tried wherever one of the case-insensitive ``keywords`` starts. A format without keywords
    sets ``alphabet`` instead, and is tried on runs of at least ``min_length`` of those characters. The secret
    is the ``value`` capture group if present, otherwise the whole match. It must have at least ``min_length``
    characters and pass ``checksum``, if set. Non-ASCII characters are replaced with ``?`` before matching.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


PLAIN_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("akia",), min_length=20),
    SecretRule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)
# Published token formats that embed a checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        checksum=ends_in_base62_crc32,
    ),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}", ("npm_",), checksum=ends_in_base62_crc32),
    SecretRule(
        "grafana",
        r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}",
        ("glsa_",),
        checksum=ends_in_hex_crc32,
    ),
    SecretRule(
        "age",
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        ("age-secret-key-1",),
        checksum=is_bech32,
    ),
    SecretRule(
        "wallet",
        rf"[xyz]prv[{_BASE58}]{{107}}",
        ("xprv", "yprv", "zprv"),
        checksum=is_base58check,
    ),
)


class SecretScanner:
    """Scans a single text for secrets."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._shapes = {
            rule_index: bytes(chr(code) in rule.alphabet for code in range(256))
            for rule_index, rule in enumerate(rules)
            if rule.alphabet
        }
        rules_by_keyword: dict[str, list[int]] = {}
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword.setdefault(keyword.lower(), []).append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def _hits(self, ascii_text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        if len(self._keywords):
            for end_index, (length, rule_indices) in self._keywords.iter(
                ascii_text.lower().decode()
            ):
                yield from (
                    (end_index + 1 - length, rule_index) for rule_index in rule_indices
                )
        for rule_index, table in self._shapes.items():
            alphabet_mask = ascii_text.translate(table) + b"\0"
            min_run = b"\1" * self._rules[rule_index].min_length
            start = alphabet_mask.find(min_run)
            while start >= 0:
                yield start, rule_index
                start = alphabet_mask.find(min_run, alphabet_mask.find(b"\0", start))

    def __call__(self, text: str) -> list[tuple[str, int, int, int, bool]]:
        # One byte per code point preserves offsets and prevents characters such as the Kelvin sign from matching.
        ascii_text = text.encode("ascii", "replace")
        hits = sorted(self._hits(ascii_text))
        search_text = ascii_text.decode() if hits else ""
        findings, resume_at = [], [0] * len(self._rules)
        for start, rule_index in hits:
            if start >= resume_at[rule_index] and (
                match := self._patterns[rule_index].match(search_text, start)
            ):
                rule, resume_at[rule_index] = self._rules[rule_index], match.end()
                group = "value" if "value" in match.re.groupindex else 0
                if len(match[group]) >= rule.min_length and (
                    not rule.checksum or rule.checksum(match[group])
                ):
                    findings.append(
                        (
                            rule.kind,
                            start,
                            match.end(),
                            match.start(group),
                            bool(rule.checksum),
                        )
                    )
        return findings


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = PLAIN_RULES + CHECKSUM_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, ordered by start offset, then by rule order.

    Each finding has a ``kind``, the ``start`` and ``end`` of the match in code points, the ``value_start``
    offset of the secret itself, and a ``verified`` flag for checksum validation. Matches of one rule are
    leftmost and non-overlapping, and a match that fails validation is not rescanned from a later offset.
    Matches of different rules may overlap. Null and empty texts have no findings. Rows are scanned
    independently, so duplicates are preserved and empty input gives an empty result. Other columns are
    preserved, but an existing ``secrets`` column is overwritten.
    """
    return documents.withColumn(
        "secrets",
        apply_text_udf(SecretScanner(rules), FINDINGS_SCHEMA, documents[text_column]),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = PLAIN_RULES + CHECKSUM_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret value in the text column with ``[SECRET]``. Nulls are preserved."""
    scanner = SecretScanner(rules)

    def redact(text: str) -> str | None:
        findings = scanner(text)
        return (
            replace_spans(
                text, [(start, end, "[SECRET]") for _, _, end, start, _ in findings]
            )
            if findings
            else None
        )

    text = documents[text_column]
    return documents.withColumn(
        text_column, coalesce(apply_text_udf(redact, "string", text), text)
    )
