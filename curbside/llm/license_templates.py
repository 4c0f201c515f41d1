"""Text templates for detecting common licences, keyed by SPDX identifier.

Templates are built from each licence's common names, substituted into typical one-line notices,
and from excerpts of its standard header or full text.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""

_PASSAGES = {
    "AGPL-3.0": (
        _GNU_HEADER.format("Affero General", "3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    ),
    "BSD-3-Clause": (
        """Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.""",
    ),
    "GPL-2.0": (
        _GNU_HEADER.format("General", "2"),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "GPL-3.0": (
        _GNU_HEADER.format("General", "3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "LGPL-2.1": (
        _GNU_HEADER.format("Lesser General", "2.1"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        _GNU_HEADER.format("Lesser General", "3"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}

# (licence id, template text) pairs.
TEMPLATES = (
    *(
        (license_id, notice.format(name))
        for license_id, names in _NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *((license_id, f"SPDX-License-Identifier: {license_id}") for license_id in _NAMES),
    *((license_id, text) for license_id, texts in _PASSAGES.items() for text in texts),
)

# Maps a licence to one whose text it contains. If both match, the contained one is not reported.
CONTAINED_LICENSES = {"BSD-3-Clause": "BSD-2-Clause"}
