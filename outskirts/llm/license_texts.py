"""Standard texts and notices for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

_MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_MIT_WARRANTY}"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""

BSD_ZERO_CLAUSE = f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_2_CLAUSE = _BSD_CONDITIONS + _BSD_WARRANTY

BSD_3_CLAUSE = f"""{_BSD_CONDITIONS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
{_BSD_WARRANTY}"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

# Full license texts, each paired with the title that may precede it.
TEXTS = {
    "MIT": ("MIT License", MIT),
    "ISC": ("ISC License", ISC),
    "0BSD": ("BSD Zero Clause License", BSD_ZERO_CLAUSE),
    "BSD-2-Clause": ("BSD 2-Clause License", BSD_2_CLAUSE),
    "BSD-3-Clause": ("BSD 3-Clause License", BSD_3_CLAUSE),
    "Apache-2.0": ("Apache License 2.0", APACHE_HEADER),
}

# License aliases used in one-line notices, in addition to the SPDX identifier.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0-only": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("a Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}

# Templates for common one-line license notices.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "SPDX-License-Identifier: {}",
)


def list_license_variants() -> list[tuple[str, str]]:
    """Return an (SPDX identifier, text) pair for every full-text and notice variant."""
    full_texts = [
        (id_, heading + text)
        for id_, (title, text) in TEXTS.items()
        for heading in ("", f"{title}\n")
    ]
    names = [(id_, name) for id_, aliases in NAMES.items() for name in (id_, *aliases)]
    notices = [
        (id_, template.format(name))
        for id_, name in names
        for template in NOTICE_TEMPLATES
    ]
    return [
        *full_texts,
        *notices,
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
