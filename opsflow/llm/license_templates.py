"""Text templates for common licenses and their notices, by SPDX identifier."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template for `license`. Words in braces distinguish similar licenses and must all match.

    If `text` starts with a `grant` clause, matching that clause alone identifies the license.
    """

    license: str
    text: str
    grant: str = ""


# Opening phrases and license names that are combined into one-line notices.
NOTICE_OPENINGS = ("licensed", "released", "distributed", "this work is licensed")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICE_NAMES = (
    ("MIT", "the {MIT License}"),
    ("ISC", "the {ISC License}"),
    ("BSD-2-Clause", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "the {BSD 3-Clause} License"),
    ("Apache-2.0", "the {Apache} License, Version {2}.0"),
    ("MPL-2.0", "the {Mozilla} Public License, Version {2}.0"),
    ("GPL-2.0", "the {GNU General} Public License, version {2}"),
    ("GPL-3.0", "the {GNU General} Public License, version {3}"),
    ("LGPL-2.1", "the GNU {Lesser} General Public License, version {2}.1"),
    ("LGPL-3.0", "the GNU {Lesser} General Public License, version {3}"),
    ("AGPL-3.0", "the GNU {Affero} General Public License, version {3}"),
    ("CC0-1.0", "{CC0} 1.0"),
    *((f"CC-{code}-4.0", f"{{CC {code} 4}}.0") for code in CREATIVE_COMMONS_TERMS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {{{terms} 4}}.0 International License")
        for code, terms in CREATIVE_COMMONS_TERMS.items()
    ),
)
# Maps each license in `license_texts` to the title words that distinguish it from similar licenses.
TITLE_WORDS = {
    "Apache-2.0": "Version 2.0",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0": "Version 2, June 1991",
    "GPL-3.0": "Version 3, 29 June 2007",
    "LGPL-2.1": "Version 2.1, February 1999",
    "LGPL-3.0": "LESSER",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0",
}

# Grant clauses and disclaimers, quoted from the licenses.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse} or promote products derived from this software without specific prior
written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
APACHE = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make
this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law."""
UNLICENSE_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information,
please refer to https://unlicense.org/"""


def _build_short_template(
    spdx_id: str, grant: str, *extra_clauses: str
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, " ".join((grant, *extra_clauses)), grant)


def _load_long_template(spdx_id: str, title_words: str) -> LicenseTemplate:
    text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    return LicenseTemplate(
        spdx_id, text.strip(" \n.!>").replace(title_words, f"{{{title_words}}}", 1)
    )


def _format_gnu_header(name: str, version: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {{{name}}} Public License as published by the Free Software Foundation, either
    version {{{version}}} of the License, or (at your option) any later version."""


TEMPLATES = (
    LicenseTemplate("MIT", MIT),
    _build_short_template("ISC", ISC, ISC_DISCLAIMER),
    _build_short_template("BSD-2-Clause", BSD_TWO_CLAUSES, BSD_DISCLAIMER),
    _build_short_template(
        "BSD-3-Clause", f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}", BSD_DISCLAIMER
    ),
    LicenseTemplate("Apache-2.0", APACHE),
    LicenseTemplate("MPL-2.0", MOZILLA),
    LicenseTemplate("GPL-2.0", _format_gnu_header("General", "2")),
    LicenseTemplate("GPL-3.0", _format_gnu_header("General", "3")),
    LicenseTemplate("LGPL-2.1", _format_gnu_header("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", _format_gnu_header("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", _format_gnu_header("Affero General", "3")),
    _build_short_template(
        "Unlicense", UNLICENSE, UNLICENSE_DEDICATION, UNLICENSE_DISCLAIMER
    ),
    *(
        _load_long_template(spdx_id, title_words)
        for spdx_id, title_words in TITLE_WORDS.items()
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(spdx_id, f"{opening} under {name}")
        for spdx_id, name in NOTICE_NAMES
        for opening in NOTICE_OPENINGS
    ),
)
