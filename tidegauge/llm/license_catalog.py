"""Templates for common public license texts and notices."""

from __future__ import annotations

from tidegauge.llm.license_templates import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSED_UNDER = f"""{_replaceable("verb", "licensed|licenced|released|distributed|published|provided|available")} under
    {_optional("the terms of")} {_optional(_replaceable("article", "the|a|an"))}"""
_LICENSE = _replaceable("spelling", "License|Licence")
_VERSION = _optional(_replaceable("version", "Version|v"))
_HOLDER = _replaceable("holder", ".+")

# Phrases that indicate a license regardless of position or context.
KEY_PHRASES = (
    Template("cc-by-phrase", "cc-by", "CC BY"),
    Template("gpl-phrase", "gpl", "General Public License"),
    Template("reserved-phrase", "reserved", "All rights reserved"),
)

_MIT = f"""
    {_optional("MIT License")} {_optional(f"Copyright {_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} {_replaceable("verb", "DISCLAIMS|DISCLAIM")} ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BULLET = _replaceable("bullet", ".{0,1}")
_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

# (label, variant, version) for each GNU license. The variant is the word before "General Public License".
_GNU = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)
# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CC_CONDITIONS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}
_CC_VERSION = _replaceable("version", "1.0|2.0|2.5|3.0|4.0")
# Labels that are also SPDX identifiers, as used in one-line license tags in source files.
_IDENTIFIERS = (
    *(
        "mit",
        "isc",
        "bsd-2-clause",
        "bsd-3-clause",
        "apache-2.0",
        "mpl-2.0",
        "unlicense",
        "cc0-1.0",
    ),
    *(label for label, _, _ in _GNU),
)
_LATER_VERSIONS = _optional(_replaceable("scope", "only|or later"))


def _gnu_notice(label: str, variant: str, version: str) -> Template:
    publisher = _optional(
        f"as published by the Free Software Foundation {_optional('either')}"
    )
    version_markup = _replaceable(
        "version", f"version {version}|v{version}|v {version}"
    )
    return Template(
        f"{label}-notice",
        label,
        f"GNU {variant} General Public License {publisher} {version_markup}",
    )


def _creative_commons_notice(code: str, conditions: str) -> Template:
    name = _replaceable(
        "name", f"CC BY-{code}|Creative Commons Attribution-{conditions}"
    )
    return Template(f"cc-by-{code}-notice", f"cc-by-{code}", f"{name} {_CC_VERSION}")


TEMPLATES = (
    *KEY_PHRASES,
    Template("mit-text", "mit", _MIT),
    Template("mit-notice", "mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc-text", "isc", _ISC),
    Template("bsd-2-clause-text", "bsd-2-clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause-text",
        "bsd-3-clause",
        _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template(
        "apache-2.0-notice",
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache {_LICENSE}, {_VERSION} 2.0
        {_optional('(the "License"); you may not use this file except in compliance with the License.')}""",
    ),
    Template(
        "mpl-2.0-notice",
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_VERSION} 2.0",
    ),
    Template(
        "unlicense-text",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0-notice",
        "cc0-1.0",
        f"CC0 1.0 {_optional('Universal')} {_optional('Public Domain Dedication')}",
    ),
    Template("cc-by-notice", "cc-by", f"Creative Commons Attribution {_CC_VERSION}"),
    *(_creative_commons_notice(*conditions) for conditions in _CC_CONDITIONS.items()),
    *(_gnu_notice(*license) for license in _GNU),
    *(
        Template(
            f"{label}-tag", label, f"SPDX-License-Identifier: {label} {_LATER_VERSIONS}"
        )
        for label in _IDENTIFIERS
    ),
)
