"""Standard notices, titles and opening paragraphs of common public licences, keyed by SPDX identifier."""

from __future__ import annotations

# A bare "All rights reserved". Many open licences begin with it, so any grant in the same file takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "Unlicense": ["the Unlicense"],
}

_NOTICE_FORMATS = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
)

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement "
    "of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on "
    "any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) "
    "arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

# Standard file headers, and the titles or grant clauses of the licence texts.
_LICENSE_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "BSD-2-Clause": [f"{_BSD_GRANT} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "GPL-2.0": [
        _GNU_HEADER.format("program", "General", "2"),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format("program", "General", "3"),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format("library", "Lesser General", "2.1"),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format("library", "Lesser General", "3"),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "AGPL-3.0": [
        _GNU_HEADER.format("program", "Affero General", "3"),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    RIGHTS_RESERVED: ["All rights reserved."],
}

TEMPLATES: list[tuple[str, str]] = [
    *(
        (spdx, fmt.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for fmt in _NOTICE_FORMATS
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, passage)
        for spdx, passages in _LICENSE_PASSAGES.items()
        for passage in passages
    ),
]
