"""License detection templates, written in the markup of the SPDX matching guidelines.

Case, punctuation and layout are ignored when matching.
"""

from dataclasses import dataclass

# Confidence weights: how strongly a match suggests that the license applies to the document.
MENTION, NOTICE, FULL_TEXT = 0.5, 0.8, 1.0


@dataclass(frozen=True)
class Template:
    label: str
    weight: float
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


PHRASES = (
    Template("cc-by", MENTION, "CC BY"),
    Template("gpl", MENTION, "General Public License"),
    Template("reserved", MENTION, "All rights reserved"),
)

_VERB = _replaceable("verb", "licensed|released|distributed|published|available")
_UNDER = f"{_VERB} under {_optional('the terms of')} {_optional(_replaceable('article', 'the|a'))}"
_LICENSE = _replaceable("license", "license|licence")
_VERSION = _optional(_replaceable("version", "version|v"))
_CREATIVE_COMMONS = _replaceable("family", "CC BY|Creative Commons Attribution")
_NON_COMMERCIAL = _replaceable("use", "NC|NonCommercial|Non-Commercial")
_SHARE_ALIKE = _replaceable("sharing", "SA|ShareAlike|Share-Alike")
_NO_DERIVATIVES = _replaceable("changes", "ND|NoDerivs|NoDerivatives")
_AS_PUBLISHED = _optional(
    f"as published by the Free Software Foundation {_optional('either')}"
)
_LESSER = _replaceable("kind", "Lesser|Library")
_BULLET = _replaceable("bullet", ".{0,3}")
_HOLDER = _replaceable("holder")

NOTICES = (
    Template("mit", NOTICE, f"{_UNDER} MIT {_LICENSE}"),
    Template("isc", NOTICE, f"{_UNDER} ISC {_LICENSE}"),
    Template(
        "bsd", NOTICE, f"{_UNDER} BSD {_replaceable('variant', '.{0,3}')} {_LICENSE}"
    ),
    Template(
        "apache-2.0", NOTICE, f"{_UNDER} Apache {_optional(_LICENSE)} {_VERSION} 2.0"
    ),
    Template("mpl-2.0", NOTICE, f"Mozilla Public {_LICENSE} {_VERSION} 2.0"),
    Template(
        "gpl-2.0", NOTICE, f"GNU General Public {_LICENSE} {_AS_PUBLISHED} {_VERSION} 2"
    ),
    Template(
        "gpl-3.0", NOTICE, f"GNU General Public {_LICENSE} {_AS_PUBLISHED} {_VERSION} 3"
    ),
    Template("lgpl", NOTICE, f"GNU {_LESSER} General Public License"),
    Template("agpl", NOTICE, "GNU Affero General Public License"),
    Template("cc-by-nc", NOTICE, f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL}"),
    Template(
        "cc-by-nc-nd",
        NOTICE,
        f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    Template(
        "cc-by-nc-sa", NOTICE, f"{_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}"
    ),
    Template("cc-by-nd", NOTICE, f"{_CREATIVE_COMMONS} {_NO_DERIVATIVES}"),
    Template("cc-by-sa", NOTICE, f"{_CREATIVE_COMMONS} {_SHARE_ALIKE}"),
    Template(
        "cc0",
        NOTICE,
        f"{_replaceable('name', 'CC0|Creative Commons Zero')} {_VERSION} 1.0",
    ),
    Template(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain",
    ),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The grants and conditions of the short licenses, up to their warranty disclaimers.
TEXTS = (
    Template(
        "mit",
        FULL_TEXT,
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_replaceable("work")} (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        {_optional("(including the next paragraph)")} shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "isc",
        FULL_TEXT,
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    Template("bsd-2-clause", FULL_TEXT, f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    Template(
        "bsd-3-clause",
        FULL_TEXT,
        f"""{_BSD_CONDITIONS}
        {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission. THIS SOFTWARE IS PROVIDED""",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES, *TEXTS)
