"""Templates for common licence notices and standard licence texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference ``text`` that identifies ``license``, given as an SPDX id where one exists."""

    license: str
    terms: str
    text: str


# Maps each SPDX id to its licence category and the names used for it in notices.
_LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC0-1.0": ("permissive", ["CC0 1.0"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 License"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 License"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 License"],
    ),
    "CC-BY-NC-SA-4.0": ("restricted", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("restricted", ["CC BY-NC-ND 4.0"]),
}

# Common prefixes of one-line licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard grant clauses and file headers for the licences above.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "BSD-2-Clause": f"{_BSD_GRANT} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
}


def build_common_templates() -> list[LicenseTemplate]:
    """Build templates for common notices, SPDX tags, licence texts and "All rights reserved"."""
    templates = [
        LicenseTemplate("all-rights-reserved", "restricted", "All rights reserved")
    ]
    for license_id, (category, names) in _LICENSES.items():
        texts = [f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES]
        texts.append(f"SPDX-License-Identifier: {license_id}")
        texts += [_LICENSE_TEXTS[license_id]] if license_id in _LICENSE_TEXTS else []
        templates += [LicenseTemplate(license_id, category, text) for text in texts]
    return templates
