"""Known licences: full texts and the short notices that stand for them, by SPDX identifier.

Long texts are files in ``texts``, named by their identifier. A full text of
the GNU licences does not say whether later versions may be used; it counts as
its own version only.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>",
]


def _long_texts() -> Iterator[tuple[str, str]]:
    """Each long text as it is usually copied: with and without its appendix, and with former addresses."""
    for path in sorted(Path(__file__).with_name("texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for part in {text, terms, terms + end}:
            for moved in {part, *(_ADDRESS.sub(address, part) for address in _ADDRESSES)}:
                for copy in {moved, moved.replace("https:", "http:"), moved.replace("http:", "https:")}:
                    yield path.stem, copy


_GNU = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("AGPL", "Affero General Public License", ["3"]),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "0BSD": ["0BSD", "Zero-Clause BSD", "BSD Zero Clause"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Version 2.0", "Apache 2"],
    "MPL-1.1": ["MPL-1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["CC0-1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
}


def _names() -> Iterator[tuple[str, str]]:
    """The usual names of the licences."""
    for licence, names in _NAMES.items():
        yield from ((licence, name) for name in names)
    for short, long, versions in _GNU:
        for version in versions:
            full = version if "." in version else version + ".0"
            for name in (short, f"GNU {short}", long, f"GNU {long}"):
                for number in {version, full}:
                    for mark in (" ", " v", " v. ", " version ", "v"):
                        said = f"{name}{mark}{number}"
                        yield from ((f"{short}-{full}-only", said + end) for end in ("", " only"))
                        later = (" or later", " or later version", " or any later version", " or (at your option) any later version")
                        yield from ((f"{short}-{full}-or-later", said + end) for end in later)
    for short, long in _CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            for name in (f"CC {short} {version}", f"Creative Commons {short} {version}", f"Creative Commons {long} {version}"):
                yield from ((f"CC-{short}-{version}", said) for said in (name, f"{name} {scope}"))


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The paragraph that the GNU licences ask for at the start of each file."""
    for short, long, versions in _GNU:
        for version in versions:
            full = version if "." in version else version + ".0"
            for work in ("program", "library", "software", "file"):
                for free in ("free software: you", "free software; you"):
                    start = (
                        f"This {work} is {free} can redistribute it and/or modify it under the terms of the GNU {long} "
                        "as published by the Free Software Foundation"
                    )
                    for number in {version, full}:
                        yield f"{short}-{full}-or-later", f"{start}, either version {number} of the License, or (at your option) any later version."
                        yield f"{short}-{full}-or-later", f"{start}; either version {number} of the License, or (at your option) any later version."
                        yield f"{short}-{full}-only", f"{start}, version {number} of the License."
                        yield f"{short}-{full}-only", f"{start}; version {number} of the License."
                        yield f"{short}-{full}-only", f"{start}, version {number}."


_APACHE_START = 'Licensed under the Apache License, Version 2.0 (the "License");'
_APACHE_USE = "you may not use this file except in compliance with the License."
_MPL_START = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: (identifier, text); a licence may have several texts, with and without its title.
KNOWN_TEXTS = [
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_START}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_START}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", _APACHE_START),
    ("Apache-2.0", f"{_APACHE_START} {_APACHE_USE}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public"),
    ("MPL-2.0", _MPL_START),
    ("MPL-2.0", f"{_MPL_START} If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", f"{_MPL_START} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((licence, f"Licensed under {name}") for licence, name in _names()),
    *_gnu_notices(),
    *_long_texts(),
]
