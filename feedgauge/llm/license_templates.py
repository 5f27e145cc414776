"""Common licences by SPDX identifier: one-line notices, standard headers and full texts."""

from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-Proprietary"

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License. Unless
required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one."""

_AFFERO_PREAMBLE = """Developers that use our General Public Licenses protect your rights with two
steps: (1) assert copyright on the software, and (2) offer you this License which gives you legal
permission to copy, distribute and/or modify the software.

A secondary benefit of defending all users' freedom is that improvements made in alternate versions
of the program, if they receive widespread use, become available for other developers to
incorporate. Many developers of free software are heartened and encouraged by the resulting
cooperation. However, in the case of software used on network servers, this result may fail to come
about. The GNU General Public License permits making a modified version and letting the public
access it on a server without ever releasing its source code to the public.

The GNU Affero General Public License is designed specifically to ensure that, in such cases, the
modified source code becomes available to the community. It requires the operator of a network
server to provide the source code of the modified version running there to the users of that server.
Therefore, public use of a modified version, on a publicly accessible server, gives the public
access to the source code of the modified version.

An older license, called the Affero General Public License and published by Affero, was designed to
accomplish similar goals. This is a different license, not a version of the Affero GPL, but Affero
has released a new version of the Affero GPL which permits relicensing under this license."""

_AFFERO_NETWORK_USE = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.

Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single
combined work, and to convey the resulting work. The terms of this License will continue to apply to
the part which is the covered work, but the work with which it is combined will remain governed by
version 3 of the GNU General Public License."""

_NON_COMMERCIAL = """NonCommercial means not primarily intended for or directed towards commercial
advantage or monetary compensation. For purposes of this Public License, the exchange of the
Licensed Material for other material subject to Copyright and Similar Rights by digital file-sharing
or similar means is NonCommercial provided there is no payment of monetary compensation in
connection with the exchange."""


def _build_gnu_notices(name: str, version: str) -> tuple[str, ...]:
    notice = f"This work is licensed under the GNU {name}, version {version}."
    return notice, _GNU_HEADER.format(name=name, version=version)


def _build_creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    return f"Licensed under CC {code} 4.0.", notice


def _replace_passage(
    text: str, start_marker: str, end_marker: str, replacement: str
) -> str:
    return f"{text[: text.index(start_marker)]}{replacement}\n\n{text[text.index(end_marker) :]}"


def _build_affero_text(gpl_text: str) -> str:
    text = gpl_text.replace("GNU General", "GNU Affero General")
    text = text.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace(
        "29 June", "19 November"
    )
    text = _replace_passage(
        text, "To protect your rights", "The precise terms", _AFFERO_PREAMBLE
    )
    return _replace_passage(
        text, "13. Use with", "14. Revised Versions", _AFFERO_NETWORK_USE
    )


def _build_non_commercial_text(cc_by_text: str) -> str:
    restriction = " for NonCommercial purposes only"
    return (
        cc_by_text.replace("Attribution 4.0", "Attribution-NonCommercial 4.0")
        .replace("Share means", f"{_NON_COMMERCIAL}\n\nShare means")
        .replace("in part; and", f"in part,{restriction}; and")
        .replace("Share Adapted Material.", f"Share Adapted Material{restriction}.")
        .replace("contents of the database;", f"contents of the database{restriction};")
    )


def _load_full_texts() -> dict[str, str]:
    texts = {
        source.name.removesuffix(".txt"): source.read_text(encoding="utf-8")
        for source in (files("feedgauge.llm") / "license_texts").iterdir()
        if source.name.endswith(".txt")
    }
    # These two are derived from their base licences: close enough for matching, but not verbatim.
    texts["AGPL-3.0"] = _build_affero_text(texts["GPL-3.0"])
    texts["CC-BY-NC-4.0"] = _build_non_commercial_text(texts["CC-BY-4.0"])
    return dict(sorted(texts.items()))


# Earlier versions of a licence are included so that they are not misclassified as later ones.
FULL_TEXTS = _load_full_texts()

LICENSE_VARIANTS = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _MIT),
    "ISC": ("Licensed under the ISC License.", _ISC),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE_HEADER),
    "BSD-2-Clause": (_BSD_CONDITIONS,),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",),
    "MPL-2.0": (_MOZILLA_HEADER,),
    "GPL-2.0": _build_gnu_notices("General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("General Public License", "3"),
    "LGPL-2.1": _build_gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_notices("Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c). All rights reserved."),
}

TEMPLATES = tuple(
    (spdx_id, text)
    for spdx_id, variants in LICENSE_VARIANTS.items()
    for text in (*variants, f"SPDX-License-Identifier: {spdx_id}")
) + tuple(FULL_TEXTS.items())
