"""Sentence patterns and sequence rules for detecting common licences and notices.

Patterns are matched against normalised sentences: lower case, single spaces for punctuation,
``license`` for ``licence``, and version numbers without the word ``version`` or a trailing ``.0``.
The wording comes from the public licence texts, and licence names are SPDX identifiers.
"""

# Prefilter: only sentences containing one of these keywords are matched against the patterns.
KEYWORDS = (
    "licen",
    "under",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "software",
    "domain",
    "creative",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!longer )"
    r"(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|(?:governed|covered) by|subject to|^license|spdx license identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GNU_NAMES = {
    "AGPL": ("(?:affero general public license|agpl)", ["3.0"]),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
    "GPL": ("(?:general public license|gpl)", ["3.0", "2.0"]),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VARIANTS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")


def _normalise_version(version: str) -> str:
    return version.removesuffix(".0").replace(".", " ")


def _build_gnu_notice_patterns() -> dict[str, str]:
    patterns = {}
    for family, (name_pattern, versions) in _GNU_NAMES.items():
        for version in versions:
            publisher = "(?: as published by the free software foundation)?(?: either)?"
            pattern = (
                f"(?:gnu )?{name_pattern}{publisher} {_normalise_version(version)}"
            )
            or_later_suffix = (
                " (?:of the license )?or (?:at your option )?(?:any )?later"
            )
            patterns[f"{family}-{version}-or-later"] = pattern + or_later_suffix
            patterns[f"{family}-{version}-only"] = pattern
    return patterns


def _build_cc_notice_patterns() -> dict[str, str]:
    return {
        f"CC-{variant}-{version}": " ".join(
            [
                "(?:cc|creative commons)",
                *map(_CC_TERMS.get, variant.split("-")),
                _normalise_version(version),
            ]
        )
        for variant in _CC_VARIANTS
        for version in _CC_VERSIONS
    }


# Patterns for the licence name in a grant sentence, keyed by SPDX identifier.
_NOTICE_PATTERNS = {
    "Apache-2.0": "apache (?:software )?(?:license )?2",
    "MIT": "(?:mit|expat)",
    "ISC": "isc",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "EPL-2.0": "(?:eclipse public license|epl) 2",
    "BSL-1.0": "(?:boost software license|bsl) 1",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
    **_build_gnu_notice_patterns(),
    **_build_cc_notice_patterns(),
}

# Patterns keyed by sentence ID; the first match takes precedence.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice .{0,40}be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any"
    " purpose with or without fee is hereby granted",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_acknowledgement": "this product includes software developed by",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "apache_contributor": "licenses this file to you under the apache license 2",
    **{
        f"under_{name}": _GRANT_PATTERN + pattern
        for name, pattern in _NOTICE_PATTERNS.items()
    },
    "under_other": "(?<!not )(?<!never )(?<!longer )licensed under|spdx license identifier",
    "copy_address": "you may obtain a copy of the license at",
    "gnu_copy": "you should have received a copy of the gnu",
    "gnu_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "as_is": "software is provided .{0,80}as is|distributed on an as is basis",
    "no_liability": "in no event shall .{0,120}be liable",
    "public_domain": "(?:is|released|placed|dedicated) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": r"^(?:copyright|©)(?: c| ©)? \d{4}",
}

# Each rule pairs a licence with its sequence of sentence IDs; `?` marks an optional sentence.
# Rules apply in order and consume matched sentences, so longer variants must come first.
_NOTICE_HEADER = "copyright? rights_reserved?"
_BSD_CLAUSES = f"{_NOTICE_HEADER} bsd_grant bsd_source bsd_binary"
RULES = (
    (
        "BSD-4-Clause",
        f"{_BSD_CLAUSES} bsd_advertising bsd_acknowledgement? bsd_endorsement",
    ),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} bsd_endorsement"),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("MIT", f"{_NOTICE_HEADER} mit_grant mit_condition"),
    ("MIT-0", f"{_NOTICE_HEADER} mit_grant as_is"),
    ("ISC", f"{_NOTICE_HEADER} isc_grant as_is"),
    ("Unlicense", "unlicense_grant"),
    ("Apache-2.0", "apache_contributor"),
    *((name, f"{_NOTICE_HEADER} under_{name}") for name in _NOTICE_PATTERNS),
    ("LicenseRef-Unknown", f"{_NOTICE_HEADER} under_other"),
    ("LicenseRef-Public-Domain", "public_domain"),
    ("LicenseRef-All-Rights-Reserved", "rights_reserved"),
)
