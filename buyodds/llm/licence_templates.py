"""Templates for common licences: one-line notices, standard headers and short full texts."""

# Whitespace and the comment markers that start a continuation line.
_SEPARATOR_PATTERN = r"[\s*#/;]+"
# Phrases that introduce a licence name in a notice.
_LEAD_IN_PATTERN = (
    rf"\b(?:(?:licensed|released|distributed|published|provided|available|shared){_SEPARATOR_PATTERN}under"
    rf"|(?:governed|covered){_SEPARATOR_PATTERN}by)\b(?:{_SEPARATOR_PATTERN}the{_SEPARATOR_PATTERN}terms{_SEPARATOR_PATTERN}of\b)?"
)
# (pattern, replacement) pairs applied in order to lowercased text. Negated notices are normalised to "unlicensed".
REWRITE_RULES = (
    (r"licenc(?=e[ds]?\b)", "licens"),
    (
        rf"(?:\b(?:not|never|no longer)|n['’]t){_SEPARATOR_PATTERN}(?:(?:be|been|yet|currently){_SEPARATOR_PATTERN})?{_LEAD_IN_PATTERN}",
        " unlicensed under",
    ),
    (
        rf"{_LEAD_IN_PATTERN}|\bspdx-license-identifier\b|\blicense ?:",
        "licensed under ",
    ),
    (r"\bnon[- ]commercial\b", "noncommercial"),
    (r"\bshare[- ]alike\b", "sharealike"),
    (r"\bno[- ]?(?:derivatives|derivs|derivative works)\b", "noderivatives"),
    (r"(?<=gpl)v(?=[0-9])", " "),
    (r"(?<=[0-9])\.0(?![0-9])", ""),
    (r"\band\b", "or"),
)
# Whenever the rewrite rules introduce a word other than "or" or a number, the raw text contains one of these words.
REWRITE_TRIGGERS = (
    *(
        "licence",
        "licenced",
        "licences",
        "license",
        "sublicence",
        "under",
        "governed",
        "covered",
    ),
    *(
        "commercial",
        "alike",
        "derivatives",
        "derivs",
        "noderivs",
        "works",
        "gplv",
        "agplv",
        "lgplv",
    ),
)
STOP_WORDS = ("a", "an", "the", "v", "version", "gnu")
# Words that distinguish similar licences. A match must contain exactly the same ones as its template.
DISTINGUISHING_WORDS = (
    "affero",
    "lesser",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
    "unlicensed",
)

_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _public_licence_names(abbreviation: str, full_name: str) -> tuple[str, ...]:
    names = abbreviation, f"{full_name} Public License"
    return tuple(
        name_format
        for name in names
        for name_format in (f"{name} {{}}", f"{{}} of {name}")
    )


def _cc_licence_names(variant: str) -> tuple[str, ...]:
    terms = " ".join(_CC_TERMS[term] for term in variant.split("-"))
    return tuple(
        f"{name} {{}}"
        for name in (
            f"CC {variant}",
            f"Creative Commons {variant}",
            f"Creative Commons {terms}",
        )
    )


# Maps each SPDX family to its versions and the names used in notices, with {} as the version placeholder.
_LICENCE_FAMILIES = {
    "AGPL": (("3.0",), _public_licence_names("AGPL", "Affero General")),
    "Apache": (
        ("1.1", "2.0"),
        ("Apache {}", "Apache License {}", "Apache Software License {}"),
    ),
    "BSD": ((), ("BSD",)),
    "BSD-2-Clause": ((), ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")),
    "BSD-3-Clause": ((), ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")),
    **{
        f"CC-{variant}": (_CC_VERSIONS, _cc_licence_names(variant))
        for variant in _CC_VARIANTS
    },
    "CC0-1.0": ((), ("CC0", "Creative Commons Zero", "Creative Commons CC0")),
    "EPL": (("1.0", "2.0"), _public_licence_names("EPL", "Eclipse")),
    "GPL": (("1.0", "2.0", "3.0"), _public_licence_names("GPL", "General")),
    "ISC": ((), ("ISC",)),
    "LGPL": (("2.0", "2.1", "3.0"), _public_licence_names("LGPL", "Lesser General")),
    "MIT": ((), ("MIT", "MIT License")),
    "MPL": (("1.1", "2.0"), _public_licence_names("MPL", "Mozilla")),
    "Unlicense": ((), ("Unlicense",)),
}
_LICENCE_NAMES = [
    (f"{family}-{version}".rstrip("-"), name.format(version))
    for family, (versions, names) in _LICENCE_FAMILIES.items()
    for name in names
    for version in (versions if name.startswith("{}") else ("", *versions))
]

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# (licence, template text) pairs. A licence may have several templates.
TEMPLATES = (
    *(
        (licence, f"{lead_in} {name}")
        for licence, name in _LICENCE_NAMES
        for lead_in in ("Licensed under", "or")
    ),
    *((family, f"is {family} licensed") for family in ("BSD", "GPL", "ISC", "MIT")),
    ("AGPL-3.0", _GPL_GRANT.format("Affero General Public License", "3")),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("GPL-2.0", _GPL_GRANT.format("General Public License", "2")),
    ("GPL-3.0", _GPL_GRANT.format("General Public License", "3")),
    ("ISC", _ISC),
    ("LGPL-2.1", _GPL_GRANT.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GPL_GRANT.format("Lesser General Public License", "3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    ("MPL-2.0", _MPL_HEADER),
)
