"""Built-in catalogue of standard short license texts and one-line notices, keyed by SPDX identifier."""

MIT = """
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
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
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
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": MIT,
}

# Versioned licenses as (SPDX identifier prefix, full name, major versions).
VERSIONED_LICENSES = (
    ("Apache", "Apache License", (2,)),
    ("MPL", "Mozilla Public License", (2,)),
    ("GPL", "GNU General Public License", (2, 3)),
    ("LGPL", "GNU Lesser General Public License", (3,)),
    ("AGPL", "GNU Affero General Public License", (3,)),
    ("CC0", "Creative Commons Zero", (1,)),
    ("CC-BY", "Creative Commons Attribution", (3, 4)),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", (3, 4)),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", (4,)),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", (3, 4)),
    ("CC-BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike", (3, 4)),
    ("CC-BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", (4,)),
)

# Templates for notices that refer to a license by name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
)


def catalogue() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs covering full texts, with and without a title, and one-line notices."""
    aliases_by_id = {
        license_id: [license_id, f"{license_id} License"]
        for license_id in LICENSE_TEXTS
    }
    for prefix, name, versions in VERSIONED_LICENSES:
        for version in versions:
            suffixes = (
                f"{version}.0",
                f"version {version}",
                f"version {version}.0",
                f"{version}.0 International License",
            )
            aliases_by_id[f"{prefix}-{version}.0"] = [
                f"{prefix}-{version}.0",
                *[f"{name} {suffix}" for suffix in suffixes],
            ]
    entries = [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *LICENSE_TEXTS.items(),
    ]
    for license_id, aliases in aliases_by_id.items():
        articles = ("", "the ", "a ") if license_id.startswith("CC") else ("", "the ")
        titles = [article + name for name in aliases for article in articles]
        entries.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        entries += [
            (license_id, template.format(title))
            for template in NOTICE_TEMPLATES
            for title in titles
        ]
        if license_id in LICENSE_TEXTS:
            titles.append(f"The {license_id} License ({license_id})")
            entries += [
                (license_id, f"{title}\n{LICENSE_TEXTS[license_id]}")
                for title in titles
            ]
    return entries
