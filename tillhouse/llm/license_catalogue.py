"""Sentence patterns for common license notices, and rules that map sentence sequences to licenses."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = FAMILIES


@dataclass(frozen=True)
class LicenseRule:
    """A space-separated sequence of sentence ids that identifies a license when matched consecutively.

    A trailing ``?`` marks an id as optional. ``OTHER`` matches any number of unknown sentences.
    """

    license: str
    family: str
    sentences: str


@dataclass(frozen=True)
class Catalogue:
    """Sentence patterns keyed by id, and the rules that use them. For both, the first match takes precedence.

    Each pattern is a regex over lowercase letters, digits and single spaces, where `` ... `` is a wildcard for
    intervening words. Each must contain one of the ``cues``, because texts without any of these keywords are skipped.
    ``openings`` are prefixes shared by several patterns, factored out so that each is only tried once.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]
    openings: Sequence[str] = ()


# Common prefixes of a license grant sentence.
_SUBJECT = r"(?:(?:this|the|all) (?:\w++ ){0,3}|(?:text|content|code) )(?:is|are)"
_VERB = "(?:licen[sc]ed|released|distributed|published|(?:made )?available)"
_GRANT = f"(?:(?:{_SUBJECT} )?{_VERB} under (?:the terms of )?(?:the |an? )?|(?:spdx )?licen[sc]e (?:identifier )?)"
# Sentences in GNU notices start with the name of the licensed work.
_WORK_IS = r"(?:\w++ ){1,4}is "


def _grant_pattern(name_pattern: str) -> str:
    # Require a literal space before "license", since after a newline the word may start the next sentence.
    return rf"{_GRANT}(?:{name_pattern})(?:\x20licen[sc]e)?(?: the license(?: you may not use ... with the license)?)?"


def _version_pattern(major: int, minor: int = 0) -> str:
    return f"(?: version | v | v| |v){major}" + (f" {minor}" if minor else "(?: 0)?")


def _gnu_name_pattern(
    variant: str, abbreviation: str, major: int, minor: int = 0
) -> str:
    return f"(?:gnu )?(?:{variant}general public license|{abbreviation}){_version_pattern(major, minor)}(?: only| or later)?"


def _gnu_notice_pattern(variant: str, major: int, minor: int = 0) -> str:
    return (
        f"{_WORK_IS}free software you can redistribute it and or modify it under the terms of the gnu "
        f"{variant}general public license as published by the free software foundation(?: either)?{_version_pattern(major, minor)}"
        "(?: of the license)?(?: or at your option any later version)?"
    )


# Licenses that a single sentence can grant, as (SPDX id, family, name pattern).
_NAMED_LICENSES = [
    ("MIT", PERMISSIVE, "mit"),
    ("ISC", PERMISSIVE, "isc"),
    ("Apache-2.0", PERMISSIVE, f"apache(?: license)?{_version_pattern(2)}"),
    ("BSD-3-Clause", PERMISSIVE, "bsd 3 clause|3 clause bsd|new bsd"),
    ("BSD-2-Clause", PERMISSIVE, "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("MPL-2.0", COPYLEFT, f"(?:mozilla public license|mpl){_version_pattern(2)}"),
    ("GPL-2.0", COPYLEFT, _gnu_name_pattern("", "gpl", 2)),
    ("GPL-3.0", COPYLEFT, _gnu_name_pattern("", "gpl", 3)),
    ("LGPL-2.1", COPYLEFT, _gnu_name_pattern("lesser ", "lgpl", 2, 1)),
    ("LGPL-3.0", COPYLEFT, _gnu_name_pattern("lesser ", "lgpl", 3)),
    ("AGPL-3.0", COPYLEFT, _gnu_name_pattern("affero ", "agpl", 3)),
    ("CC0-1.0", PUBLIC_DOMAIN, "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("Unlicense", PUBLIC_DOMAIN, "unlicense"),
]
# Creative Commons variants, as (abbreviation, family, full name pattern).
_CREATIVE_COMMONS_VARIANTS = [
    ("BY", PERMISSIVE, "attribution"),
    ("BY-SA", COPYLEFT, "attribution share ?alike"),
    ("BY-ND", RESTRICTED, "attribution no ?deriv(?:ative)?s"),
    ("BY-NC", RESTRICTED, "attribution non ?commercial"),
    ("BY-NC-SA", RESTRICTED, "attribution non ?commercial share ?alike"),
    ("BY-NC-ND", RESTRICTED, "attribution non ?commercial no ?deriv(?:ative)?s"),
]
_NAMED_LICENSES += [
    (
        f"CC-{abbreviation}-{major}.0",
        family,
        f"(?:cc {abbreviation.lower().replace('-', ' ')}|creative commons {name_pattern}){_version_pattern(major)}"
        "(?: international| unported)?",
    )
    for abbreviation, family, name_pattern in _CREATIVE_COMMONS_VARIANTS
    for major in (3, 4)
]

# Sentences from the longer notices, matched by their first and last words.
_NOTICE_SENTENCES = {
    "ALL_RIGHTS": r"(?:(?:copyright|c|\d{4}) [^\n]{0,100})?all rights reserved",
    "COPYRIGHT": r"copyright (?:c )?\d{4}[^\n]{0,100}",
    "MIT_PERMISSION": "permission is hereby granted free of charge ... subject to the following conditions",
    "MIT_CONDITION": "the above copyright notice and this permission notice ... substantial portions of the software",
    "AS_IS": "the software is provided as is without warranty ... non ?infringement",
    "NO_LIABILITY": "in no event shall the authors (?:or copyright holders )?be liable ... dealings in the software",
    "ISC_PERMISSION": "permission to use copy modify and (?:or )?distribute this software for any purpose with or "
    "without fee ... in all copies",
    "BSD_PERMISSION": "redistribution and use in source and binary forms ... conditions are met",
    "BSD_SOURCE": "redistributions of source code must retain ... the following disclaimer",
    "BSD_BINARY": "redistributions in binary form must reproduce ... with the distribution",
    "BSD_ENDORSEMENT": "(?:neither )?the names? of ... without specific prior written permission",
    "BSD_AS_IS": "this software is provided by ... implied warranties ... are disclaimed",
    "APACHE_COPY": "you may obtain a copy of the license at ... license 2 0",
    "APACHE_AS_IS": "unless required by applicable law ... under the license ... either express or implied",
    "MPL_SUBJECT": f"this source code form is subject to the terms of the mozilla public license{_version_pattern(2)}",
    "GPL2_FREE": _gnu_notice_pattern("", 2),
    "GPL3_FREE": _gnu_notice_pattern("", 3),
    "LGPL2_FREE": _gnu_notice_pattern("lesser ", 2, 1),
    "LGPL3_FREE": _gnu_notice_pattern("lesser ", 3),
    "AGPL3_FREE": _gnu_notice_pattern("affero ", 3),
    "GNU_AS_IS": f"{_WORK_IS}distributed in the hope ... without any warranty ... for a particular purpose",
    "UNENCUMBERED": "this is free and unencumbered software released into the public domain",
}

# "All rights reserved" directly before a grant is part of the copyright line, so these rules also consume it.
_GRANTS = [
    ("MIT", PERMISSIVE, "MIT_PERMISSION MIT_CONDITION AS_IS? NO_LIABILITY?"),
    ("ISC", PERMISSIVE, "ISC_PERMISSION"),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT BSD_AS_IS?",
    ),
    ("BSD-2-Clause", PERMISSIVE, "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_AS_IS"),
    ("Apache-2.0", PERMISSIVE, "UNDER_Apache-2.0 APACHE_COPY APACHE_AS_IS?"),
    ("MPL-2.0", COPYLEFT, "MPL_SUBJECT"),
    ("GPL-2.0", COPYLEFT, "GPL2_FREE GNU_AS_IS?"),
    ("GPL-3.0", COPYLEFT, "GPL3_FREE GNU_AS_IS?"),
    ("LGPL-2.1", COPYLEFT, "LGPL2_FREE GNU_AS_IS?"),
    ("LGPL-3.0", COPYLEFT, "LGPL3_FREE GNU_AS_IS?"),
    ("AGPL-3.0", COPYLEFT, "AGPL3_FREE GNU_AS_IS?"),
    ("Unlicense", PUBLIC_DOMAIN, "UNENCUMBERED"),
    *((spdx, family, f"UNDER_{spdx}") for spdx, family, _ in _NAMED_LICENSES),
]

COMMON_LICENSES = Catalogue(
    sentences=_NOTICE_SENTENCES
    | {f"UNDER_{spdx}": _grant_pattern(name) for spdx, _, name in _NAMED_LICENSES},
    rules=[
        *(
            LicenseRule(spdx, family, f"ALL_RIGHTS? {sentences}")
            for spdx, family, sentences in _GRANTS
        ),
        LicenseRule("All-Rights-Reserved", PROPRIETARY, "ALL_RIGHTS"),
    ],
    cues=[
        "licen",
        "under",
        "right",
        "permission",
        "redistribution",
        "warrant",
        "liable",
        "unencumbered",
    ],
    openings=[_WORK_IS, _GRANT],
)
