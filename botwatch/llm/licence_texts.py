"""Templates of common licences by SPDX identifier: typical notices, headers, short full texts."""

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
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT
ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program."""

_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_notices(name: str) -> list[str]:
    prefixes = ("Licensed under", "Released under", "This work is licensed under")
    return [name.removeprefix("the "), *(f"{prefix} {name}" for prefix in prefixes)]


def _build_gnu_templates(variant: str, version: str) -> list[str]:
    name = f"GNU {variant} Public License"
    headers = (_GNU_GRANT, f"{_GNU_GRANT}\n\n{_GNU_DISCLAIMER}")
    formatted_headers = [
        header.format(name=name, version=version) for header in headers
    ]
    return _build_notices(f"the {name}, version {version}") + formatted_headers


def _build_creative_commons_templates(code: str) -> list[str]:
    expanded_code = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
    full_name = f"a Creative Commons {expanded_code} 4.0 International License"
    return _build_notices(f"CC {code} 4.0") + _build_notices(full_name)


_TEXTS = {
    "MIT": [*_build_notices("the MIT License"), _MIT],
    "ISC": [*_build_notices("the ISC License"), _ISC],
    "BSD-2-Clause": [
        *_build_notices("the BSD 2-Clause License"),
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        *_build_notices("the BSD 3-Clause License"),
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    ],
    "Apache-2.0": [
        *_build_notices("the Apache License, Version 2.0"),
        _APACHE_GRANT,
        f"{_APACHE_GRANT}\n\n{_APACHE_DISCLAIMER}",
    ],
    "MPL-2.0": [*_build_notices("the Mozilla Public License Version 2.0"), _MPL],
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    **{
        f"CC-{code}-4.0": _build_creative_commons_templates(code)
        for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
    "CC0-1.0": _build_notices("CC0 1.0 Universal"),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-Proprietary": [
        "All rights reserved.",
        "Copyright (c) All rights reserved.",
    ],
}

TEMPLATES: list[tuple[str, str]] = [
    (licence, text)
    for licence, texts in _TEXTS.items()
    for text in (*texts, f"SPDX-License-Identifier: {licence}")
]
