"""Default license texts and notices, used when no custom catalogue is provided.

Licenses are keyed by SPDX identifier. Short licenses and notices are stored verbatim; the full
texts of long licenses are stored only as digests.
"""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Texts of common licenses and their standard notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_NOTICE,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_NOTICE.format(version=2),
    "GPL-3.0": _GPL_NOTICE.format(version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_NOTICE,
    "Zlib": _ZLIB,
}

# Output of ``compute_license_digests`` for the published text of each long license. Where usage
# instructions follow "END OF TERMS AND CONDITIONS", digests of the text truncated after and before
# that line are also included.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea"],
    "GFDL-1.2": ["addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"],
    "GFDL-1.3": ["1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"],
    "GPL-1.0": [
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
        "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    ],
    "GPL-2.0": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ],
    "GPL-3.0": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    ],
    "LGPL-2.0": [
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ],
    "LGPL-2.1": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ],
    "LGPL-3.0": ["a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"],
    "MPL-1.1": ["36cc630f513ae966ca89ef91e9dfa558efad487443b6a693fcd3571063855af2"],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}

_GNU_TITLES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = [
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
]
_CREATIVE_COMMONS_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Aliases for each license, as used in titles and one-line notices.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
    **{
        f"{family}-{version}": [
            name
            for number in (version, version.removesuffix(".0"))
            for name in (
                f"GNU {_GNU_TITLES[family]} Public License, version {number}",
                f"GNU {_GNU_TITLES[family]} Public License v{number}",
                f"GNU {family}v{number}",
                f"{family}v{number}",
            )
        ]
        for family, version in _GNU_VERSIONS
    },
    **{
        f"CC-{terms}-4.0": [f"Creative Commons {title} 4.0 International License"]
        for terms, title in _CREATIVE_COMMONS_TITLES.items()
    },
}

_NOTICE_SUBJECTS = [
    "",
    *(f"This {noun} is" for noun in ("work", "project", "software", "code", "file")),
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
_NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (license_id, text) for one-line notices and license texts with and without titles."""
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    for license_id, aliases in LICENSE_NAMES.items():
        names = [license_id, f"{license_id} License", *aliases]
        notices = [
            f"SPDX-License-Identifier: {license_id}",
            *(f"License: {n}" for n in names),
        ]
        notices += [
            f"{subject} {verb} under {article} {name}."
            for subject in _NOTICE_SUBJECTS
            for verb in _NOTICE_VERBS
            for article in _NOTICE_ARTICLES
            for name in names
        ]
        if license_id in LICENSE_TEXTS:
            titles = ["", *names, *(f"The {name}" for name in names)]
            notices += [f"{title}\n\n{LICENSE_TEXTS[license_id]}" for title in titles]
        yield from ((license_id, text) for text in notices)
