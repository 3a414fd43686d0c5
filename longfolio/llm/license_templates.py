"""Text templates for common public licenses and license notices, labeled by SPDX identifier."""

from typing import NamedTuple

from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)


class LicenseTemplate(NamedTuple):
    """Reference ``text`` for a ``license``. A match must contain all ``required`` words."""

    license: str
    text: str
    required: str = ""


# A one-line notice is a prefix plus a license name. Each name lists the keywords required to
# distinguish it from the others.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version {} of
the License, or (at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("GPL-2.0-or-later", _GPL.format(2), "2"),
    LicenseTemplate("GPL-3.0-or-later", _GPL.format(3), "3"),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}", spdx)
        for spdx, _, _ in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx, f"{prefix} {name}.", required)
        for spdx, name, required in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)
