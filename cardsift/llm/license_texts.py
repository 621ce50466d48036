"""Reference texts of common public licences and their standard notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib import resources

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

FULL_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
    + _ISC_DISCLAIMER,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
"""
    + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""

# The first paragraph of each licence's standard file header.
FILE_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0-or-later": _GNU_NOTICE.format("General", 2),
    "GPL-3.0-or-later": _GNU_NOTICE.format("General", 3),
    "LGPL-3.0-or-later": _GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0-or-later": _GNU_NOTICE.format("Affero General", 3),
}

# Aliases used for each licence in one-line notices, in addition to its SPDX identifier.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
        "GPL-2.0",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
        "GPL-3.0",
    ),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
        "LGPL-3.0",
    ),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPLv3",
        "AGPL-3.0",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The terms are followed by an appendix on how to apply them, which many copies omit.
_END_OF_TERMS = re.compile(
    r"END OF TERMS AND CONDITIONS|(?=ADDENDUM: How to use)|(?=Exhibit A - )|(?=EXHIBIT A -)"
)


def load_long_texts() -> dict[str, str]:
    """Load the verbatim texts of the long licences. A GNU "or later" grant comes from a notice, never the text."""
    files = sorted(
        (resources.files(__package__) / "license_files").iterdir(),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".txt")
    }


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield every built-in ``(license, text)`` pair: full texts with and without title or appendix, and notices."""
    yield from (
        *FULL_TEXTS.items(),
        *FILE_NOTICES.items(),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    )
    for license_id, text in load_long_texts().items():
        end = _END_OF_TERMS.search(text)
        yield from (
            (license_id, text[:length])
            for length in sorted({len(text), *(end.span() if end else ())})
        )
    for license_id, text in FULL_TEXTS.items():
        for title in NAMES[license_id]:
            yield from (
                (license_id, f"{heading}\n{text}")
                for heading in (title, f"{title} ({license_id})")
            )
    for license_id in dict.fromkeys([*NAMES, *FILE_NOTICES]):
        for name in (license_id, *NAMES.get(license_id, ())):
            for prefix in ("Licensed under", "License:", "SPDX-License-Identifier:"):
                yield license_id, f"{prefix} {name}"
