"""Templates for the published texts and notices of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. Phrases in braces distinguish it from similar licenses and must match verbatim."""

    license: str
    terms: str
    text: str


PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
)

_MIT = """Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD = """{Redistribution and use} in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_HEADER = """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by
the Free Software Foundation, either {version %s} of the License, or (at your option) any later version."""

_MPL_HEADER = "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}."

_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Code, name and terms of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the {MIT License}."),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", PERMISSIVE, "Licensed under the {Apache License}, Version {2.0}."
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL_HEADER),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "{CC0 1.0} Universal"),
    *(
        LicenseTemplate(spdx, COPYLEFT, _GNU_HEADER % (name, version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            spdx, COPYLEFT, f"licensed under the {{{name}}}, {{version {version}}}"
        )
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", terms, text)
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for text in (
            f"Licensed under {{CC {code} {version}}}",
            f"under a {{Creative Commons {name} {version}}}",
        )
    ),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *dict.fromkeys(
        LicenseTemplate(spdx, terms, f"{{SPDX-License-Identifier: {spdx}}}")
        for spdx, terms, _ in _TEXT_TEMPLATES
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "{All rights reserved}."
    ),
)
