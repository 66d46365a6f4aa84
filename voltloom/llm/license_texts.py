"""Reference texts and notices for common licences, keyed by SPDX identifier."""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full texts of short licences, as (title, body). The title is optional when matching.
FULL_TEXTS = {
    "0BSD": ("BSD Zero Clause License", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "ISC": ("ISC License", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    "MIT": ("MIT License", _MIT),
}

# Digests of long licences, computed by `read_license_folder` from the full texts that Debian ships.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    "CC0-1.0": "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",
    "GFDL-1.3-only": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-2.0-only": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0-only": "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    "LGPL-2.1-only": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0-only": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-2.0": "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
}

# The first paragraphs of standard file headers.
HEADERS = {
    "AGPL-3.0-or-later": _GPL_HEADER.format(
        name="Affero General Public License", version=3
    ),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GPL_HEADER.format(name="General Public License", version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(name="General Public License", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Full names of the Creative Commons licence conditions, keyed by abbreviation.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_gnu_names(short_name: str, full_name: str, *versions: str) -> list[str]:
    titles = (short_name, f"GNU {short_name}", f"GNU {full_name}")
    version_labels = [
        f"{prefix} {version}" for prefix in ("v", "version") for version in versions
    ]
    return [f"{title} {label}" for title in titles for label in version_labels]


def _build_creative_commons_names(terms: str) -> list[str]:
    full_name = "Creative Commons " + "-".join(
        _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
    )
    return [f"{full_name} 4.0", f"{full_name} 4.0 International"]


# Aliases used for each licence in one-line notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause"],
    "AGPL-3.0-only": _build_gnu_names(
        "AGPL", "Affero General Public License", "3", "3.0"
    ),
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": _build_gnu_names("GPL", "General Public License", "2", "2.0"),
    "GPL-3.0-only": _build_gnu_names("GPL", "General Public License", "3", "3.0"),
    "ISC": [],
    "LGPL-2.1-only": _build_gnu_names("LGPL", "Lesser General Public License", "2.1"),
    "LGPL-3.0-only": _build_gnu_names(
        "LGPL", "Lesser General Public License", "3", "3.0"
    ),
    "MIT": ["Expat"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
} | {
    f"CC-{terms}-4.0": _build_creative_commons_names(terms)
    for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
}

# Text that can precede and follow the licence name in a one-line notice.
NOTICE_PREFIXES = ["SPDX-License-Identifier:"] + [
    f"{subject} {verb} under {article}"
    for subject in (
        "",
        "This file is",
        "This project is",
        "This software is",
        "This work is",
    )
    for verb in ("available", "distributed", "licensed", "released")
    for article in ("", "a", "the", "the terms of the")
]
NOTICE_SUFFIXES = ["", "License"]

# Spellings and symbols treated as equivalent in licence texts, as (variant, canonical) pairs.
EQUIVALENT_SPELLINGS = (
    ("&", "and"),
    ("©", "c"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("analyse", "analyze"),
    ("artefact", "artifact"),
    ("authoris", "authoriz"),
    ("behaviour", "behavior"),
    ("cancelled", "canceled"),
    ("centre", "center"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("https", "http"),
    ("judgement", "judgment"),
    ("licence", "license"),
    ("offence", "offense"),
    ("organis", "organiz"),
    ("owner", "holder"),
    ("programme", "program"),
    ("recognis", "recogniz"),
    ("utilis", "utiliz"),
    ("whilst", "while"),
    ("wilful", "willful"),
)
