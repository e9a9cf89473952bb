"""License templates keyed by SPDX identifier: standard notices and the text of short licenses."""

# Names as they appear in notices such as "Licensed under the ...".
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": [
        "CC0 1.0",
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Creative Commons licenses are combinations of these conditions. Each version has its own jurisdiction label.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# Published license texts or headers, split into paragraphs. The first paragraph identifies the license.
_LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
        """The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
        """The Software is provided "as is", without warranty of any kind, express or implied, including but not limited
        to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
        the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.""",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "http://www.apache.org/licenses/LICENSE-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": [_BSD_CONDITIONS, _BSD_DISCLAIMER],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", _BSD_DISCLAIMER],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "GPL-2.0": [_GPL_GRANT.format(kind="General", version=2)],
    "GPL-3.0": [_GPL_GRANT.format(kind="General", version=3)],
    "LGPL-2.1": [
        _GPL_GRANT.format(kind="Lesser General", version=2.1).replace(
            "program", "library"
        )
    ],
    "LGPL-3.0": [_GPL_GRANT.format(kind="Lesser General", version=3)],
    "AGPL-3.0": [_GPL_GRANT.format(kind="Affero General", version=3)],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as distinct (SPDX identifier, text) pairs."""
    names_by_id = {
        spdx_id: [name if name.startswith("CC") else f"the {name}" for name in names]
        for spdx_id, names in _LICENSE_NAMES.items()
    }
    names_by_id |= _creative_commons_names()
    notices = [
        (spdx_id, f"{prefix} {name}")
        for spdx_id, names in names_by_id.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ]
    tags = [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in names_by_id]
    texts = [
        (spdx_id, text)
        for spdx_id, paragraphs in _LICENSE_TEXTS.items()
        for text in (paragraphs[0], " ".join(paragraphs))
    ]
    return list(dict.fromkeys([*notices, *tags, *texts]))


def _creative_commons_names() -> dict[str, list[str]]:
    names_by_id = {}
    for code in _CC_COMBINATIONS:
        for version, scope in _CC_VERSIONS.items():
            title = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
            title = (
                title if version == "4.0" else title.replace("Derivatives", "Derivs")
            )
            full_names = [
                f"{article} Creative Commons {title} {version} {scope} License"
                for article in ("a", "the")
            ]
            names_by_id[f"CC-{code}-{version}"] = [f"CC {code} {version}", *full_names]
    return names_by_id
