"""Text templates for common public licenses, named by their SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text variant. A match must contain each ``required`` phrase word for word."""

    license: str
    text: str
    required: tuple[str, ...] = ()


# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
    ),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
}

# License grant clauses and standard file headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} Public License as published by the Free Software Foundation, either {version} the
License, or (at your option) any later version."""
GNU_VARIANTS = {
    "GPL-2.0": ("GNU General", "version 2 of"),
    "GPL-3.0": ("GNU General", "version 3 of"),
    "LGPL-2.1": ("GNU Lesser General", "version 2.1 of"),
    "LGPL-3.0": ("GNU Lesser General", "version 3 of"),
    "AGPL-3.0": ("GNU Affero General", "version 3 of"),
}

# Text after the grant clause, for licenses short enough to be quoted in full.
NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
MIT_TAIL = NO_WARRANTY.format(parties="AUTHORS OR COPYRIGHT HOLDERS")
ISC_TAIL = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
UNLICENSE_TAIL = f"""In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. {NO_WARRANTY.format(parties="AUTHORS")}
For more information, please refer to <https://unlicense.org/>"""

TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "All rights reserved",
        ("all rights reserved",),
    ),
    *(
        LicenseTemplate(
            spdx,
            f"{verb} under {name}",
            (name.removeprefix("the ").removeprefix("a "),),
        )
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    LicenseTemplate("MIT", MIT),
    LicenseTemplate("ISC", ISC),
    LicenseTemplate("BSD-2-Clause", BSD),
    LicenseTemplate(
        "BSD-3-Clause", f"{BSD} {BSD_THIRD_CLAUSE}", ("endorse or promote",)
    ),
    LicenseTemplate("Apache-2.0", APACHE, ("Apache License, Version 2.0",)),
    LicenseTemplate("MPL-2.0", MOZILLA, ("Mozilla Public License", "2.0")),
    LicenseTemplate("Unlicense", UNLICENSE),
    LicenseTemplate("MIT", f"{MIT} {MIT_TAIL}"),
    LicenseTemplate("ISC", f"{ISC} {ISC_TAIL}", ("permission notice",)),
    LicenseTemplate("BSD-2-Clause", f"{BSD} {BSD_TAIL}", ("in binary form",)),
    LicenseTemplate(
        "BSD-3-Clause", f"{BSD} {BSD_THIRD_CLAUSE} {BSD_TAIL}", ("endorse or promote",)
    ),
    LicenseTemplate("Unlicense", f"{UNLICENSE} {UNLICENSE_TAIL}"),
    *(
        LicenseTemplate(spdx, GNU.format(name=name, version=version), (name, version))
        for spdx, (name, version) in GNU_VARIANTS.items()
    ),
)
