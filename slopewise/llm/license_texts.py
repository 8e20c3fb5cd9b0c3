"""Texts of common licenses and license notices, listed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_ALL_RIGHTS_RESERVED = "All rights reserved."

# Identifier, category, text, and the optional headings that may precede the text.
_LICENSE_TEXTS = (
    (
        "MIT",
        "permissive",
        _MIT,
        ("MIT License", "The MIT License", "The MIT License (MIT)"),
    ),
    ("ISC", "permissive", _ISC, ("ISC License", "The ISC License")),
    (
        "BSD-2-Clause",
        "permissive",
        _BSD.format(third_clause=""),
        (
            _ALL_RIGHTS_RESERVED,
            "BSD 2-Clause License",
            f"BSD 2-Clause License {_ALL_RIGHTS_RESERVED}",
        ),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        (
            _ALL_RIGHTS_RESERVED,
            "BSD 3-Clause License",
            f"BSD 3-Clause License {_ALL_RIGHTS_RESERVED}",
        ),
    ),
    ("Apache-2.0", "permissive", _APACHE_HEADER, ()),
    ("MPL-2.0", "copyleft", _MPL_HEADER, ()),
    (
        "GPL-2.0-or-later",
        "copyleft",
        _GPL_HEADER.format(name="General Public License", version=2),
        (),
    ),
    (
        "GPL-3.0-or-later",
        "copyleft",
        _GPL_HEADER.format(name="General Public License", version=3),
        (),
    ),
    (
        "LGPL-3.0-or-later",
        "copyleft",
        _GPL_HEADER.format(name="Lesser General Public License", version=3),
        (),
    ),
    (
        "AGPL-3.0-or-later",
        "copyleft",
        _GPL_HEADER.format(name="Affero General Public License", version=3),
        (),
    ),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
        (),
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary", _ALL_RIGHTS_RESERVED, ()),
)

# Identifier, category, and the digest `license_scan.license_digests` computes for each long license's published text.
# Apache has three variants: the full text, without the appendix, and without both the appendix and end-of-terms line.
LONG_LICENSES = (
    (
        "CC0-1.0",
        "public_domain",
        "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",
    ),
    (
        "Apache-2.0",
        "permissive",
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    (
        "Apache-2.0",
        "permissive",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    (
        "Apache-2.0",
        "permissive",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ),
    (
        "Artistic-1.0-Perl",
        "copyleft",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "MPL-1.1",
        "copyleft",
        "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
    ),
    (
        "GPL-1.0-only",
        "copyleft",
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    ),
    (
        "LGPL-2.0-only",
        "copyleft",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.1-only",
        "copyleft",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "GFDL-1.2-only",
        "copyleft",
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3-only",
        "copyleft",
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
)

# Identifier, category, and the aliases a one-sentence notice may use instead of the identifier.
_LICENSE_NAMES = (
    ("CC0-1.0", "public_domain", ("CC0", "CC0 1.0 Universal")),
    ("MIT", "permissive", ()),
    ("ISC", "permissive", ()),
    ("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    ("Apache-2.0", "permissive", ("Apache License 2.0", "Apache License, Version 2.0")),
    ("CC-BY-4.0", "permissive", ("Creative Commons Attribution 4.0 International",)),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        ("GPL-2.0", "GPLv2", "GNU General Public License, version 2"),
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        ("GPL-3.0", "GPLv3", "GNU General Public License, version 3"),
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        ("LGPL-3.0", "LGPLv3", "GNU Lesser General Public License, version 3"),
    ),
    (
        "AGPL-3.0-only",
        "copyleft",
        ("AGPL-3.0", "AGPLv3", "GNU Affero General Public License, version 3"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("Creative Commons Attribution-ShareAlike 4.0 International",),
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        ("Creative Commons Attribution-NonCommercial 4.0 International",),
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    ),
)
_NOTICE_PREFIXES = (
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This project is licensed",
)
_NOTICE_SUFFIXES = ("{}", "the {}", "the {} License", "a {} License")


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, category and text of every built-in license and notice variant."""
    for identifier, category, text, headings in _LICENSE_TEXTS:
        for heading in ("", *headings):
            yield identifier, category, f"{heading}\n{text}"
    for identifier, category, aliases in _LICENSE_NAMES:
        yield identifier, category, f"SPDX-License-Identifier: {identifier}"
        for prefix, suffix, name in product(
            _NOTICE_PREFIXES, _NOTICE_SUFFIXES, (identifier, *aliases)
        ):
            yield identifier, category, f"{prefix} under {suffix.format(name)}."
