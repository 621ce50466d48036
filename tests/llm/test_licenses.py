"""The copyright lines and holders in these tests are fictional."""

import re
import textwrap

from cardsift.llm import queries
from cardsift.llm.license_texts import (
    FILE_NOTICES,
    FULL_TEXTS,
    iter_license_texts,
    load_long_texts,
)
from cardsift.llm.licenses import canonical_digest, scan_licenses
from tests.llm.support import read_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def rewrap_text(text, width, prefix=""):
    paragraphs = (
        textwrap.fill(" ".join(part.split()), width, break_on_hyphens=False)
        for part in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


def test_query_matches_exact_line_search_for_notices(spark, tables):
    actual = {
        row.doc_id: row
        for row in queries.document_licenses(spark, tables.folder).collect()
    }
    for document in read_rows(tables.folder, "documents"):
        text, row = document["text"] or "", actual.pop(document["doc_id"])
        assert row.licenses == ",".join(
            name for notice, name in NOTICES.items() if notice in text.split("\n")
        )
        for name, start, end in (
            span.split(":") for span in row.spans.split(",") if span
        ):
            assert NOTICES[text[int(start) : int(end)].strip()] == name
    assert not actual


def test_digests_are_unique_across_licenses():
    digests = {(name, canonical_digest(text)) for name, text in iter_license_texts()}
    assert len(digests) == len({digest for _, digest in digests})


def test_ignores_formatting_but_rejects_changed_terms(make_documents):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    british_mit = mit.replace("sublicense", "sub-licence").replace('"', "“").lower()
    bulleted_bsd = (
        bsd.replace("1.", "*")
        .replace("2.", "*")
        .replace("3.", "(c)")
        .replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER ")
    )
    cases = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright © 2020 A. Nobody\r\n\r\n{rewrap_text(british_mit, 50)}": [
            "MIT"
        ],
        rewrap_text(
            f"Copyright (c) 1999 Nobody Ltd\n\nAll rights reserved.\n{bulleted_bsd}",
            61,
            " * ",
        ): ["BSD-3-Clause"],
        f"# Copyright 2024 Nobody\n#\n{rewrap_text(FILE_NOTICES['Apache-2.0'], 70, '# ')}\n#\nimport os": [
            "Apache-2.0"
        ],
        "int x;\n// SPDX-License-Identifier: GPL-2.0-or-later\nDISTRIBUTED UNDER THE TERMS OF THE ISC LICENCE": [
            "GPL-2.0-or-later",
            "ISC",
        ],
        mit.replace("free of charge", "for a fee"): [],
        "This is not released under the MIT License.": [],
    }
    actual = scan_licenses(make_documents(enumerate(cases))).sort("doc_id").collect()
    assert [row.licenses for row in actual] == list(cases.values())


def test_detects_multi_paragraph_license_within_longer_text(make_documents):
    mit, bsd, isc = (
        FULL_TEXTS[name].strip() for name in ("MIT", "BSD-3-Clause", "ISC")
    )
    header = rewrap_text(f"All rights reserved.\n\n{bsd}", 70, " * ")
    titled_mit = f"MIT License\n\nCopyright 2020 A. Nobody\n\n{mit}"
    cases = {
        f"/*\n * Copyright (c) 1999 Nobody Ltd\n{header}\n */\nint x;": [
            ("BSD-3-Clause", header)
        ],
        f"How to use it.\n\n{titled_mit}\n\nThanks to all.\n\nLicense: CC0": [
            ("MIT", titled_mit),
            ("CC0-1.0", "License: CC0"),
        ],
        "\n\nThe next package\n\n".join([mit, isc, mit]): [
            ("MIT", mit),
            ("ISC", isc),
            ("MIT", mit),
        ],
        f"How to use it.\n\n{mit}".replace(
            "\n\nThe above", "\n\nNo use for profit.\n\nThe above"
        ): [],
    }
    actual = scan_licenses(make_documents(enumerate(cases))).sort("doc_id").collect()
    assert [
        [(match.license, text[match.start : match.end]) for match in row.matches]
        for text, row in zip(cases, actual)
    ] == list(cases.values())


def test_detects_long_licenses_by_full_text(make_documents):
    long_texts = load_long_texts()
    terms, end_marker, _ = long_texts["Apache-2.0"].partition(
        "END OF TERMS AND CONDITIONS"
    )
    cases = {
        **{text: [name] for name, text in long_texts.items()},
        terms: ["Apache-2.0"],
        terms + end_marker: ["Apache-2.0"],
        f"How to use it.\n\n{long_texts['LGPL-3.0-only']}\n\n{long_texts['GPL-3.0-only']}": [
            "GPL-3.0-only",
            "LGPL-3.0-only",
        ],
        terms.replace("royalty-free", "paid"): [],
    }
    actual = scan_licenses(make_documents(enumerate(cases))).sort("doc_id").collect()
    assert {"CC0-1.0", "GPL-2.0-only", "MPL-2.0"} <= long_texts.keys()
    assert [row.licenses for row in actual] == list(cases.values())


def test_allows_copyright_holder_name_in_license_terms(make_documents):
    def render_license(license_id, holder, declared_holder=None):
        text = FULL_TEXTS[license_id]
        for placeholder in (
            "THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
            "THE COPYRIGHT HOLDER OR CONTRIBUTORS",
            "THE AUTHORS OR\nCOPYRIGHT HOLDERS",
            "the copyright holder",
        ):
            text = text.replace(placeholder, holder)
        assert holder in text
        return f"Copyright 2020 {declared_holder or holder}\n{rewrap_text(text, 60)}"

    cases = {
        render_license("BSD-3-Clause", "Nobody & Søn, Inc."): ["BSD-3-Clause"],
        render_license("BSD-2-Clause", "THE TRUSTEES OF THE UNIVERSITY OF NOWHERE"): [
            "BSD-2-Clause"
        ],
        render_license("MIT", "A. Nobody"): ["MIT"],
        render_license("MIT", "A. Nobody").replace("IN NO EVENT", "IN ANY EVENT"): [],
        render_license(
            "MIT",
            "Nobody, unless you have paid for support and have told us of each fault in good time,",
        ): [],
        render_license(
            "MIT", "THIS BE USED COMMERCIALLY NOR THE AUTHORS", "A. Nobody"
        ): [],
        render_license("MIT", "Somebody Else", "A. Nobody"): [],
        **{
            render_license("MIT", " ".join(f"Name{n}" for n in range(n_words))): ["MIT"]
            for n_words in (12, 13, 300)
        },
    }
    actual = scan_licenses(make_documents(enumerate(cases))).sort("doc_id").collect()
    assert [row.licenses for row in actual] == list(cases.values())


def test_strips_copyright_statement_but_keeps_rest_of_line(make_documents):
    mit = FULL_TEXTS["MIT"].strip()
    bsd = FULL_TEXTS["BSD-2-Clause"].strip()
    copyright_line = "Copyright (c) 1999-2004, 2010 Nobody Co., Ltd. and its affiliates. All rights reserved.\n"
    cases = {
        "Copyright 2020 Ann Lee. Licensed under the MIT License.": ["MIT"],
        "© 2020 Dr. A. Lee <ann@example.org>, licensed under the MIT License": ["MIT"],
        " ".join(f"MIT License Copyright (c) 2020 Ann Lee {mit}".split()): ["MIT"],
        " ".join(f"Copyright 2020 Ann Lee {bsd}".split()): ["BSD-2-Clause"],
        f"Copyright Ann Lee\n{mit}": ["MIT"],
        f"(c) 2020 ann lee\n{mit}": ["MIT"],
        f"{copyright_line * 2}\n{bsd}": ["BSD-2-Clause"],
        f"Copyright 2020 Ann Lee. Commercial use is forbidden.\n{mit}": [],
        f"Copyright 2020 Ann Lee. Commercial use is forbidden.\n\n{mit}": [],
        **{
            rewrap_text(f"Copyright 2020 Ann Lee\n\n{bsd}", 70, "#" * prefix_len): [
                "BSD-2-Clause"
            ]
            for prefix_len in (20, 21, 90)
        },
        **{rewrap_text(mit, width): ["MIT"] for width in range(30, 80)},
    }
    actual = scan_licenses(make_documents(enumerate(cases))).sort("doc_id").collect()
    assert [row.licenses for row in actual] == list(cases.values())


def test_query_matches_brute_force_line_comparison(spark, tables):
    def tokenise(text):
        return re.sub(
            r"\W+",
            " ",
            text.lower().replace("released", "licensed").replace("this work is", ""),
        ).split()

    def normalise(text):
        return tuple(
            word for word in tokenise(text) if word not in ("the", "version", "v")
        )

    license_tokens = [(name, normalise(text)) for name, text in iter_license_texts()]
    expected = {}
    for document in read_rows(tables.folder, "documents"):
        lines = set(map(normalise, (document["text"] or "").split("\n")))
        expected[document["doc_id"]] = ",".join(
            sorted({name for name, tokens in license_tokens if tokens in lines})
        )
    assert (
        dict(
            queries.document_licenses(spark, tables.folder)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_with_custom_catalogue(spark, make_documents):
    catalogue = [
        ("Own", "Use it, kindly."),
        ("Own", "use it kindly"),
        ("Twin", "USE IT KINDLY"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue = spark.createDataFrame(catalogue, "license string, text string")
    documents = make_documents(
        [
            (1, None),
            (2, ""),
            (None, "line\n" * 50_000 + "use it kindly"),
            (4, "use it kindly"),
            (4, "use it kindly"),
        ]
    )
    actual = {row.doc_id: row for row in scan_licenses(documents, catalogue).collect()}
    assert {doc_id: row.licenses for doc_id, row in actual.items()} == {
        1: [],
        2: [],
        None: ["Own", "Twin"],
        4: ["Own", "Twin"],
    }
    assert (
        actual[None].matches[0] == (250_000, 250_013, "line", "Own")
        and len(actual[4].matches) == 2
    )
    assert scan_licenses(documents.limit(0)).count() == 0
