"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised sentences: lower case, single spaces, no punctuation except dots in
version numbers, the spelling "license", and "version 2" for "v2" or "v. 2". Licences use their SPDX identifiers.
"""

_CC_TERM_PATTERNS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_NAME_PATTERNS = {
    "-".join(["CC-BY", *terms]): " ".join(
        ["(?:cc by|creative commons attribution)", *map(_CC_TERM_PATTERNS.get, terms)]
    )
    + rf"(?! (?:{'|'.join(_CC_TERM_PATTERNS.values())})\b)"
    for terms in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"])
}
# Patterns for the name of each licence or licence family as it appears in notices.
_LICENSE_NAME_PATTERNS = {
    "AGPL": "affero general public license|agpl",
    "LGPL": "(?:lesser|library) general public license|lgpl",
    "GPL": "(?<!affero |lesser |library )general public license|gpl",
    "GFDL": "free documentation license|gfdl",
    "Apache": "apache(?! software foundation)",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    **_CC_NAME_PATTERNS,
    "CC0-1.0": "cc0|creative commons zero",
    "MIT": "(?<=the |under |license |or |and )mit(?! 0| no attribution)|mit(?= license)",
    "MIT-0": "mit 0|mit no attribution",
    "ISC": "isc",
    "BSD-2-Clause": "bsd 2 clause(?! patent| plus| views)|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause(?! clear| attribution| no)|3 clause bsd|new bsd|modified bsd",
    "BSL-1.0": r"boost software license|bsl 1\.0",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}
_VERSIONS = {
    "AGPL": ["3.0"],
    "LGPL": ["2.0", "2.1", "3.0"],
    "GPL": ["1.0", "2.0", "3.0"],
    "GFDL": ["1.1", "1.2", "1.3"],
    "Apache": ["1.1", "2.0"],
    "MPL": ["1.1", "2.0"],
    "EPL": ["1.0", "2.0"],
    **dict.fromkeys(_CC_NAME_PATTERNS, ["2.0", "2.5", "3.0", "4.0"]),
}
_GNU_FAMILIES = ("AGPL", "LGPL", "GPL", "GFDL")

_GRANT_PHRASE_PATTERN = (
    "(?:(?:licensed|released|distributed|published|available|provided|covered|governed|subject) (?:under|by|to)"
    "|(?:modify it|this document|to you) under)"
)
_NEGATION_PATTERN = (
    r"\b(?:not|never|neither|nor|nothing|none of|no longer|formerly|previously|a work)"
)
# A licence name only matches as a title, or shortly after a grant phrase that is not negated.
_GRANT_CONTEXT_PATTERN = (
    r"(?<=^(?:the |gnu )?(?=(?:\S+ ){1,4}license(?: version| copyright|$))|^license "
    rf"|(?<!{_NEGATION_PATTERN} (?:\S+ ){{0,3}})\b{_GRANT_PHRASE_PATTERN} (?:(?!not |nor |except |than |instead )\S+ ){{0,12}})"
)
_VERSION_PREFIX_PATTERN = "(?: software| license| as published by the free software foundation| either| version){0,4}"


def _build_version_pattern(versions: list[str]) -> str:
    alternatives = "|".join(
        version.replace(".0", "(?:.0)?").replace(".", r"\.") for version in versions
    )
    return rf"{_VERSION_PREFIX_PATTERN} (?:{alternatives})(?![.\d])"


def _build_grant_pattern(name_pattern: str) -> str:
    """Build a grant pattern whose match starts at the licence name, so licences in a sentence are found in order."""
    return rf"(?=(?:{name_pattern})\b){_GRANT_CONTEXT_PATTERN}(?:{name_pattern})"


_LICENSE_GRANT_PATTERNS = {
    **{
        f"{family}-{version}": _build_grant_pattern(_LICENSE_NAME_PATTERNS[family])
        + _build_version_pattern([version])
        for family, versions in _VERSIONS.items()
        for version in versions
    },
    **{
        family: _build_grant_pattern(pattern)
        + (
            f"(?!{_build_version_pattern(_VERSIONS[family])})"
            if family in _VERSIONS
            else ""
        )
        for family, pattern in _LICENSE_NAME_PATTERNS.items()
    },
}

# Maps each known sentence's identifier to its pattern. Sentences that grant a licence by name use that name as identifier.
SENTENCE_PATTERNS = {
    **_LICENSE_GRANT_PATTERNS,
    "or-later": r"or (?:at your option )?any later version|(?<=\d )or later",
    "denial": rf"{_NEGATION_PATTERN} (?:\S+ ){{0,3}}{_GRANT_PHRASE_PATTERN} (?:\S+ ){{0,6}}?(?:license|{'|'.join(_LICENSE_NAME_PATTERNS.values())})",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice (?:.{0,40} )?shall be included in all",
    "boost-permission": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "isc-condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    "all-rights-reserved": "all rights reserved",
    "compliance": "you may not use this file except in compliance with the license",
    "copy-available": "you (?:may obtain|should have received) a copy of the|if a copy of the mpl was not distributed",
    "see-terms": "see the .{0,40}license for (?:more details|the specific language)",
    "terms-link": "https? .{0,60}licenses?",
    "as-is": "is provided (?:.{0,80} )?as is|on an as is basis|without any warranty",
    "no-liability": "in no event (?:shall|will) .{0,80} liable",
}

_NOTICE_RULES = (
    (
        "BSD-4-Clause",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    ("BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary"),
    ("MIT", "mit-permission mit-condition"),
    ("MIT-0", "mit-permission as-is"),
    ("ISC", "isc-permission isc-condition"),
    ("0BSD", "isc-permission as-is"),
    ("BSL-1.0", "boost-permission"),
    ("Zlib", "zlib-permission zlib-origin"),
    ("Unlicense", "unencumbered public-domain"),
    *(
        (f"{family}-{version}-{scope}", f"{family}-{version} {sentence_id}")
        for family in _GNU_FAMILIES
        for version in _VERSIONS[family]
        for scope, sentence_id in (("or-later", "or-later"), ("only", ""))
    ),
    *(
        (name, name)
        for name in _LICENSE_GRANT_PATTERNS
        if name.rpartition("-")[0] not in _GNU_FAMILIES
    ),
    ("LicenseRef-Public-Domain", "public-domain"),
)
# Each identifier in an SPDX tag is treated as a separate sentence, named by this prefix plus the lower-cased identifier.
TAG_PREFIX = "spdx:"
_TAG_SPELLINGS = {
    spelling: name
    for name, _ in _NOTICE_RULES
    for spelling in (name, name.removesuffix("-only").replace("-or-later", "+"))
}
# Pairs of (licence, required consecutive sentence identifiers). Rules are applied in order and consume the
# sentences they match, so a licence does not also match a shorter licence contained within it.
RULES = (
    *_NOTICE_RULES,
    *(
        (name, TAG_PREFIX + spelling.lower())
        for spelling, name in _TAG_SPELLINGS.items()
    ),
)
# Sentences common to many licences. They do not trigger a review if no rule consumes them.
NEUTRAL_CLAUSES = "all-rights-reserved or-later compliance copy-available see-terms terms-link as-is no-liability".split()

# Substrings used as a prefilter, purely for performance. Every known sentence contains at least one of them.
KEYWORDS = (
    "licen right permission distribut warrant liable publi advertising endorse misrepresent provided later under "
    "governed covered subject sold used released available copy basis"
).split()
# An unrecognised sentence that matches this pattern may change the licence terms.
LEGAL_TERMS_PATTERN = r"(?:sub)?licens\w+|permission is|redistribut\w+|(?:may|must|shall) not be (?:used|sold)"
# Wording that restricts a licence or combines it with another. Only counts when it is not part of a known sentence.
RESTRICTIONS_PATTERN = (
    r"prohibited|forbidden|restricted to|not (?:permitted|allowed)|(?:may|must|shall|can) not \w+|non ?commercial"
    r"|(?:no|not for) (?:commercial|resale|military|production)|(?:uses?|purposes?) only|(?:only|solely|except) for"
    r"|do not (?:use|copy|sell|distribute|modify)|(?:and|or|with) (?:the )?(?:\S+ ){1,3}?(?:license|clause|exception)"
)
