"""Sentences of common licence texts and notices, and the rules that tell
licences by them.

A sentence is known by one wording or by several.  Wordings leave out what
differs from one copy to the next, such as the name of a copyright holder.
"""

from __future__ import annotations

SENTENCES: dict[str, str | tuple[str, ...]] = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-notice-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "mit-release": "Released under the MIT License",
    "mit-licensed": ("Licensed under the MIT License", "This project is licensed under the MIT License"),
    "apache-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "apache-text-https": "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "apache-grant": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
        "under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    ),
    "apache-copy": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    ),
    "apache-licensed": ("Licensed under the Apache License, Version 2.0", "This project is licensed under the Apache License, Version 2.0"),
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions of source code must retain the above copyright notice, this list of conditions, and the following disclaimer",
    ),
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "endorse or promote products derived from this software without specific prior written permission",
    "bsd-warranty": "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-warranty": "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "python-text": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2 1. This LICENSE AGREEMENT is between the Python Software Foundation",
    "mpl-1.1-text": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. \"Commercial Use\" means",
    "mpl-1.1-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "mpl-2.0-text": "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means",
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-1.0-text": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "epl-1.0-notice": "made available under the terms of the Eclipse Public License v1.0",
    "epl-2.0-text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    "epl-2.0-notice": (
        "made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0",
        "made available under the terms of the Eclipse Public License v. 2.0",
    ),
    "cc0-text": "CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES",
    "gpl-warranty": tuple(
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"
        for work in ("program", "library")
    )
    + ("distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",),
    "gpl-licensed-2": "This work is licensed under the GNU General Public License, version 2",
    "gpl-licensed-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-licensed-2-later": (
        "This work is licensed under the GNU General Public License, version 2 or later",
        "This work is licensed under the GNU General Public License, version 2 or any later version",
        "This work is licensed under the GNU General Public License, version 2 or (at your option) any later version",
    ),
    "gpl-licensed-3-later": (
        "This work is licensed under the GNU General Public License, version 3 or later",
        "This work is licensed under the GNU General Public License, version 3 or any later version",
        "This work is licensed under the GNU General Public License, version 3 or (at your option) any later version",
    ),
}

#: Licences (SPDX names) and the sentences, in order, that show them.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice-next", "mit-warranty")),
    ("MIT", ("mit-release",)),
    ("MIT", ("mit-licensed",)),
    *(("Apache-2.0", (text, "apache-grant", "apache-copy")) for text in ("apache-text", "apache-text-https")),
    *(("Apache-2.0", (text,)) for text in ("apache-text", "apache-text-https")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-licensed",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse", "bsd-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty")),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("0BSD", ("0bsd-grant", "isc-warranty")),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("BSL-1.0", ("boost-grant",)),
    ("BSL-1.0", ("boost-notice",)),
    ("Unlicense", ("unlicense",)),
    ("PSF-2.0", ("python-text",)),
    ("CC0-1.0", ("cc0-text",)),
    ("GPL-2.0-only", ("gpl-licensed-2",)),
    ("GPL-3.0-only", ("gpl-licensed-3",)),
    ("GPL-2.0-or-later", ("gpl-licensed-2-later",)),
    ("GPL-3.0-or-later", ("gpl-licensed-3-later",)),
]
for _name in ("MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0"):
    _text, _notice = f"{_name.lower()}-text", f"{_name.lower()}-notice"
    RULES += [(_name, (_text, _notice)), (_name, (_text,)), (_name, (_notice,))]

#: GNU licences: short name, full name, version as written and in SPDX, date, and what the notice calls the work.
for _short, _full, _version, _spdx, _date, _work in (
    ("gpl", "General Public License", "1", "1.0", "February 1989", "program"),
    ("gpl", "General Public License", "2", "2.0", "June 1991", "program"),
    ("gpl", "General Public License", "3", "3.0", "29 June 2007", "program"),
    ("lgpl", "Library General Public License", "2", "2.0", "June 1991", "library"),
    ("lgpl", "Lesser General Public License", "2.1", "2.1", "February 1999", "library"),
    ("lgpl", "Lesser General Public License", "3", "3.0", "29 June 2007", "library"),
    ("agpl", "Affero General Public License", "3", "3.0", "19 November 2007", "program"),
):
    _text, _later, _only = f"{_short}-text-{_version}", f"{_short}-redistribute-{_version}", f"{_short}-only-{_version}"
    _terms = f"redistribute it and/or modify it under the terms of the GNU {_full}"
    _of = "" if _version == "1" else " of the License"
    _starts = (f"This {_work} is free software: you can ", "")
    SENTENCES |= {
        _text: f"GNU {_full} Version {_version}, {_date} Copyright (C)",
        _later: tuple(
            f"{start}{_terms} as published by the Free Software Foundation, either version {_version}{_of}, or (at your option) any later version"
            for start in _starts
        ),
        _only: tuple(
            f"{start}{_terms}{end}"
            for start in _starts
            for end in (
                f" as published by the Free Software Foundation; version {_version}",
                f" version {_version} as published by the Free Software Foundation",
                f", version {_version}, as published by the Free Software Foundation",
            )
        ),
    }
    _name = f"{_short.upper()}-{_spdx}"
    # The text alone grants no later version; the notice at its end is a model.
    RULES += [
        (f"{_name}-only", (_text, _later, "gpl-warranty")),
        (f"{_name}-only", (_text,)),
        (f"{_name}-or-later", (_later, "gpl-warranty")),
        (f"{_name}-or-later", (_later,)),
        (f"{_name}-only", (_only, "gpl-warranty")),
        (f"{_name}-only", (_only,)),
    ]

for _version in ("1.1", "1.2", "1.3"):
    _notice = f"gfdl-notice-{_version}"
    SENTENCES[_notice] = f"under the terms of the GNU Free Documentation License, Version {_version} or any later version published by the Free Software Foundation"
    RULES.append((f"GFDL-{_version}-or-later", (_notice,)))

for _code, _full in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    _licensed, _notice, _text = (f"cc-{_code.lower()}-{kind}" for kind in ("licensed", "attribution", "text"))
    SENTENCES |= {
        _licensed: f"Licensed under CC {_code} 4.0",
        _notice: (
            f"This work is licensed under a Creative Commons {_full} 4.0 International License",
            f"licensed under a Creative Commons {_full} 4.0 International License",
            f"licensed under the Creative Commons {_full} 4.0 International License",
        ),
        _text: f"Creative Commons {_full} 4.0 International Public License By exercising the Licensed Rights",
    }
    RULES += [(f"CC-{_code}-4.0", (name,)) for name in (_licensed, _notice, _text)]

for _name in sorted({name for name, _ in RULES}):
    SENTENCES[f"spdx-{_name}"] = f"SPDX-License-Identifier: {_name}"
    SENTENCES[f"stated-{_name}"] = (
        f"License: {_name}",
        f"{_name} licensed",
        *(f"This {work} is {_name} licensed" for work in ("code", "library", "project", "software")),
    )
    RULES += [(_name, (f"{kind}-{_name}",)) for kind in ("spdx", "stated")]

#: Sentences that open the full text of a licence, whose next known sentence may be pages away.
OPENINGS = {name for name in SENTENCES if "-text" in name}
