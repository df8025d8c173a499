"""Wordings by which documents state their licence, by SPDX identifier.

Taken from the licences themselves and from the notices that they recommend.
"""

#: Stands for every licence that is not listed, reserved rights among them.
UNKNOWN = "unknown"

TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or any later version.",
        "Released under the GNU GPL v2.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or any later version.",
        "Released under the GNU GPL v3.",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "BSD-3-Clause": (
        "Released under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "CC0-1.0": (
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "https://creativecommons.org/publicdomain/zero/1.0/",
    ),
    UNKNOWN: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "This software is proprietary. Use is subject to license terms.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
}

_VERSION = r"(?: licen[sc]e)?,?[ -]?\(?(?:version |v\.? ?)?"
_LATER = r"(?:\.0)?(?![.\d]*\d)(?:-only|-or-later|\+)?"
_CC = r"(?:CC[ -]|creative commons )"
_CC_END = r"[ -]4\.0(?: international)?(?: (?:public )?licen[sc]e)?"

#: For each licence the name that stands for all others, and a pattern of its names; letter case counts only where a pattern says so.
NAMES = {
    "MIT": ("the MIT License", r"(?-i:MIT)(?: licen[sc]e)?|mit licen[sc]e"),
    "Apache-2.0": ("the Apache License, Version 2.0", rf"apache{_VERSION}2{_LATER}"),
    "GPL-2.0": ("the GNU General Public License, version 2", rf"(?:GNU )?(?:GPL|general public licen[sc]e){_VERSION}2{_LATER}"),
    "GPL-3.0": ("the GNU General Public License, version 3", rf"(?:GNU )?(?:GPL|general public licen[sc]e){_VERSION}3{_LATER}"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",
                 rf"(?:GNU )?(?:LGPL|lesser general public licen[sc]e){_VERSION}3{_LATER}"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",
                 rf"(?:GNU )?(?:AGPL|affero general public licen[sc]e){_VERSION}3{_LATER}"),
    "BSD-3-Clause": ("the 3-Clause BSD License", r"(?:3-clause|new|revised) BSD(?: licen[sc]e)?|BSD[ -]3-clause(?: licen[sc]e)?"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", rf"(?:MPL|mozilla public licen[sc]e){_VERSION}2{_LATER}"),
    "CC-BY-4.0": ("CC BY 4.0", rf"{_CC}(?:BY|attribution){_CC_END}"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", rf"{_CC}(?:BY|attribution)[ -](?:SA|sharealike){_CC_END}"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", rf"{_CC}(?:BY|attribution)[ -](?:NC|noncommercial){_CC_END}"),
    "CC0-1.0": ("CC0 1.0", r"CC0(?:[ -]1\.0)?"),
}

#: Other licences: reserved rights, an SPDX identifier, or capitalised words before "License".
UNLISTED_NAME = (
    "the Other License",
    r"all rights reserved|(?<=SPDX-License-Identifier: )[\w.+-]+|(?<= (?-i:OR) )[\w.+-]*\d[\w.+-]*"
    r"|(?-i:(?!(?:The|GNU|General|Lesser|Affero|Apache|Mozilla|BSD|Creative|Commons|Attribution|Public)\b)"
    r"\b[A-Z][\w.-]*(?: [A-Z\d][\w.-]*){0,5} Licen[sc]e\b)(?:,? (?:version |v\.? ?)?\d[\d.]*\b)?",
)

#: Words that tell nothing about licences when they stand only with each other.
COMMON_WORDS = frozenset(
    "a an and any are as at be by can for from in is it its may not of on one or that the this to was with you".split()
)
