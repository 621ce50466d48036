"""All credentials in these tests are synthetic."""

import hashlib
import re
import string
import time
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries
from cardsift.llm.secret_scan import (
    CHECKSUM_RULES,
    PLAIN_RULES,
    SecretScanner,
    find_secrets,
    is_bech32,
    redact_secrets,
)
from tests.llm.support import collect_multiset, get_physical_plan, read_rows

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    "token",
    "ToKen",
    "toKen",
    "passwd",
    "api_key",
    "apikey",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "akia",
    "😀",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "0123456789ab", "ABCDEFGH", "x", "?"]),
        max_size=14,
    ).map("".join)
)
def test_prefiltered_scan_matches_regex_reference(text):
    assert [
        finding[:3] for finding in SecretScanner(PLAIN_RULES)(text)
    ] == reference_spans(text)


def test_query_matches_regex_reference(spark, tables):
    expected = set()
    for row in read_rows(tables.folder, "documents"):
        spans = reference_spans(row["text"] or "")
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS]
        expected.add(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    findings_df = queries.secret_findings(spark, tables.folder)
    assert set(
        collect_multiset(findings_df)
    ) == expected and "Exchange" not in get_physical_plan(findings_df)


def test_detects_only_tokens_with_valid_checksums():
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body = "MadeUpForTheTest" + "x" * 14
    grafana_body = "glsa_" + "MadeUp00" * 4
    wallet_key = bytes.fromhex("0488ade4") + bytes(74)
    wallet_key += hashlib.sha256(hashlib.sha256(wallet_key).digest()).digest()[:4]
    tokens = {
        "github": f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}",
        "npm": f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), base62, 6)}",
        "grafana": f"{grafana_body}_{zlib.crc32(grafana_body.encode()).to_bytes(4, 'little').hex()}",
        "wallet": encode_base_n(
            int.from_bytes(wallet_key, "big"), re.sub("[0OIl]", "", base62), 111
        ),
    }
    scanner = SecretScanner(CHECKSUM_RULES)
    for kind, token in tokens.items():
        assert scanner(f"é {token}.") == [(kind, 2, 2 + len(token), 2, True)]
        assert scanner(token[:12] + "Z" + token[13:]) == []
    assert (
        is_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
        and is_bech32("A12UEL5L")
        and not is_bech32("A12UEL5Q")
    )


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for text in (
        "token" * 100_000,
        "AKIA" * 100_000,
        "a" * 1_000_000,
        "token=" * 100_000,
    ):
        SecretScanner(PLAIN_RULES + CHECKSUM_RULES)(text)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark, make_documents):
    long_text = "word " * 200_000 + "password: madeup1"
    documents = make_documents(
        [
            (1, None),
            (2, ""),
            (None, long_text),
            (4, "token=madeup2"),
            (4, "token=madeup2"),
        ]
    )
    scanned_rows = find_secrets(
        documents.withColumn("secrets", documents.key)
    ).collect()
    assert [[secret.start for secret in row.secrets] for row in scanned_rows] == [
        [],
        [],
        [1_000_000],
        [0],
        [0],
    ]
    redacted = [
        row.text and row.text[-18:] for row in redact_secrets(documents).collect()
    ]
    assert redacted == [
        None,
        "",
        "password: [SECRET]",
        "token=[SECRET]",
        "token=[SECRET]",
    ]
    assert find_secrets(documents.limit(0)).count() == 0
    assert (
        find_secrets(
            spark.sql("SELECT CAST(X'FF' AS STRING) || 'token=madeup3' AS text")
        )
        .first()
        .secrets[0]
        .start
        == 1
    )
