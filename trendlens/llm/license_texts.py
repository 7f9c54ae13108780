"""Licence texts that scans know by default.

Short ones are stated here without their copyright lines; long ones are files
in ``full_licenses``, named by SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_TWO = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

FULL_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
""",
    "BSD-2-Clause": _BSD_TWO + _WARRANTY,
    "BSD-3-Clause": _BSD_TWO + _BSD_THIRD + _WARRANTY,
}

# How notices name a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["the 2-Clause BSD License", "the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the 3-Clause BSD License", "the BSD 3-Clause License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL, version 2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL, version 3", "GPL-3.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License", "MIT"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
}

# Sentences in which a notice names its licence.
NOTICES = [subject + verb + " under {}" for subject in ("", "This work is ", "This software is ", "This document is ")
           for verb in ("licensed", "released", "distributed")] + ["SPDX-License-Identifier: {}"]

# A statement that no licence is given.
RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")

# Behind this line, licences tell how to apply them; many copies leave that out.
END = "END OF TERMS AND CONDITIONS"


def full_texts() -> list[tuple[str, str]]:
    """(license_id, text) of every whole licence, with and without what
    follows its terms."""
    found = list(FULL_TEXTS.items())
    for file in sorted(files(__package__).joinpath("full_licenses").iterdir(), key=lambda file: file.name):
        key, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition(END)
        found += [(key, text), *([(key, terms + end), (key, terms)] if end else [])]
    return found


def known_texts() -> list[tuple[str, str]]:
    """(license_id, text) of the full texts and of every notice with every name."""
    notices = [(key, notice.format(name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    return [*full_texts(), RESERVED, *notices]
