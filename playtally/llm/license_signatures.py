"""Hand-written signatures for detecting license notices, grouped by license label.

A signature is a regular expression over lowercased words separated by single spaces, so
"Version 2.0" becomes ``version 2 0``. ``@`` marks its keyword, a whole word that every match must
contain; ``@(one|other)`` marks alternatives. A signature is evaluated only where its keyword
occurs, and can match at most ``CONTEXT_WORDS`` words on either side of it. Labels are SPDX
identifiers where applicable.
"""

import re
from typing import NamedTuple

CONTEXT_WORDS = 16

# Priorities in ascending order, from a bare license name to a phrase from the license text.
MENTION, FAMILY, VERSION, VARIANT, WORDING = range(1, 6)


class Signature(NamedTuple):
    """A pattern that identifies a license. When matches overlap, the higher priority wins."""

    label: str
    priority: int
    pattern: str

    @property
    def keywords(self) -> list[str]:
        markers = re.findall(r"@(?:\(([\w|]+)\)|(\w+))", self.pattern)
        if len(markers) != 1:
            raise ValueError(
                f"a signature must mark exactly one keyword: {self.pattern}"
            )
        return "".join(markers[0]).split("|")


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(version |ver |v |v)?"
_GPL = f"general public {_LICENSE}"
_PUBLISHED = "as published by the free software @foundation (either )?version"
_BY = "(creative commons |cc )?@attribution"
_NC = "(noncommercial|non commercial)"
_SA = "(sharealike|share alike)"
_ND = "(noderivs|noderivatives|no derivatives|no derivative works)"

_MENTIONS = {
    "mit": ["mit @license"],
    "apache": ["apache @license"],
    "gpl": ["general public @license"],
}

_FAMILIES = {
    "afl": [f"@academic free {_LICENSE}"],
    "agpl": [f"(gnu )?@affero ({_GPL}|gpl)", "(gnu )?@agpl"],
    "apache": [
        f"@apache (software {_LICENSE}|licence)",
        "licensed to the @apache software foundation",
    ],
    "artistic": [
        f"(perl )?@artistic {_LICENSE}",
        "under the same terms as @perl itself",
    ],
    "bsd": [f"@bsd (style |like )?{_LICENSE}", "@bsd licensed"],
    "cc": [f"creative @commons {_LICENSE}", "@creativecommons org licenses"],
    "cc-by": [
        "@cc by",
        "creative commons @attribution",
        "creative commons @namensnennung",
    ],
    "cc-by-nc": ["@cc by nc", f"{_BY} {_NC}", "@namensnennung nicht kommerziell"],
    "cc-by-nc-nd": ["@cc by nc nd", f"{_BY} {_NC} {_ND}"],
    "cc-by-nc-sa": ["@cc by nc sa", f"{_BY} {_NC} {_SA}"],
    "cc-by-nd": ["@cc by nd", f"{_BY} {_ND}"],
    "cc-by-sa": [
        "@cc by sa",
        f"{_BY} {_SA}",
        "@namensnennung weitergabe unter gleichen bedingungen",
        "@attribution partage dans les mêmes conditions",
        "(atribución|reconocimiento) @compartirigual",
    ],
    "cddl": [f"common development and @distribution {_LICENSE}"],
    "cecill": [f"{_LICENSE} @cecill", f"@cecill (free software )?{_LICENSE}"],
    "epl": [f"@eclipse public {_LICENSE}"],
    "eupl": ["european union public @(license|licence)"],
    "gfdl": [f"@gnu free documentation {_LICENSE}", "@gfdl"],
    "gpl": [
        "general public @licence",
        "(gnu|under the) @gpl",
        "@gpl licen[cs]ed?",
        "licence publique générale @gnu",
        "licencia pública general (de )?@gnu",
    ],
    "isc": [f"@isc {_LICENSE}"],
    "lgpl": [f"(gnu )?@(lesser|library) ({_GPL}|gpl)", "(gnu )?@lgpl"],
    "lppl": [f"@latex project public {_LICENSE}"],
    "mit": [
        "mit @(licence|licensed|lizenz)",
        f"@expat {_LICENSE}",
        "@(licence|licencia) mit",
    ],
    "mpl": [f"@mozilla public {_LICENSE}"],
    "ms-pl": [f"@microsoft public {_LICENSE}"],
    "ms-rl": [f"@microsoft reciprocal {_LICENSE}"],
    "ncsa": [f"(university of )?illinois @ncsa open source {_LICENSE}"],
    "odbl": [f"open @database {_LICENSE}", "@odbl"],
    "odc-by": [f"open data commons @attribution {_LICENSE}", "@odc by"],
    "ofl": [f"(sil )?open @font {_LICENSE}"],
    "ogl": ["open government @(license|licence)"],
    "openrail": ["(creativeml |bigscience )?@openrail( m)?"],
    "openssl": [f"@openssl {_LICENSE}"],
    "pddl": [f"public domain @dedication and {_LICENSE}", "@pddl"],
    "postgresql": [f"@postgresql {_LICENSE}"],
    "proprietary": [
        "all rights @reserved",
        "alle rechte @vorbehalten",
        "tous droits @(réservés|reserves)",
        "todos los derechos @reservados",
        "todos os direitos @reservados",
        "tutti i diritti (sono )?@riservati",
        "alle rechten @voorbehouden",
        "@proprietary and confidential",
        "confidential and @proprietary",
        f"end user {_LICENSE} @agreement",
    ],
    "psf": [f"python software @foundation {_LICENSE}"],
    "public-domain": [
        "(released|placed|dedicated|put) (in|into|to) the public @domain",
        "this (work|file|text|code|image) is in the public @domain",
        "(werk|text|datei) ist @gemeinfrei",
    ],
    "sspl": ["server side public @license"],
    "unlicense": ["the @unlicense", "@unlicense org"],
    "upl": [f"universal @permissive {_LICENSE}"],
    "wtfpl": ["@wtfpl"],
    "zlib": [f"@zlib (libpng )?{_LICENSE}"],
}

_VERSIONS = {
    "0bsd": ["@0bsd", "@bsd zero clause", "zero clause @bsd"],
    "afl-3.0": [f"@academic free {_LICENSE} {_VERSION_PREFIX}3 0", "@afl 3 0"],
    "agpl-3.0": [
        f"(gnu )?@affero {_GPL} {_VERSION_PREFIX}3( 0)?",
        f"@agpl {_VERSION_PREFIX}3( 0)?",
        "@(agplv3|agpl3)",
    ],
    "apache-1.1": [f"@apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"],
    "apache-2.0": [
        f"@apache (software )?{_LICENSE} {_VERSION_PREFIX}2( 0)?",
        f"@apache {_VERSION_PREFIX}2( 0)? licen[cs]ed?",
        f"({_LICENSE}|identifier|under|under the) @apache 2 0",
        "@apache org licenses license 2 0",
    ],
    "artistic-2.0": [f"@artistic ({_LICENSE} )?{_VERSION_PREFIX}2 0"],
    "bsd-2-clause": [
        "@bsd (2|two) clause",
        "(2|two) clause @bsd",
        f"simplified @bsd {_LICENSE}",
        f"@freebsd {_LICENSE}",
    ],
    "bsd-3-clause": [
        "@bsd (3|three) clause",
        "(3|three) clause @bsd",
        f"(new|modified|revised) @bsd {_LICENSE}",
    ],
    "bsd-4-clause": ["@bsd (4|four) clause", f"(original|4 clause) @bsd {_LICENSE}"],
    "bsl-1.0": [f"@boost software {_LICENSE}( {_VERSION_PREFIX}1 0)?", "@bsl 1 0"],
    "busl-1.1": [f"business source @license( {_VERSION_PREFIX}1 1)?", "@busl 1 1"],
    "cc-by-2.0": ["@cc by 2 0", f"{_BY} 2 0 generic"],
    "cc-by-3.0": ["@cc by 3 0", f"{_BY} 3 0", "@creativecommons org licenses by 3 0"],
    "cc-by-4.0": ["@cc by 4 0", f"{_BY} 4 0", "@creativecommons org licenses by 4 0"],
    "cc-by-nc-3.0": ["@cc by nc 3 0", f"{_BY} {_NC} 3 0"],
    "cc-by-nc-4.0": [
        "@cc by nc 4 0",
        f"{_BY} {_NC} 4 0",
        "@creativecommons org licenses by nc 4 0",
    ],
    "cc-by-nc-nd-3.0": ["@cc by nc nd 3 0", f"{_BY} {_NC} {_ND} 3 0"],
    "cc-by-nc-nd-4.0": [
        "@cc by nc nd 4 0",
        f"{_BY} {_NC} {_ND} 4 0",
        "@creativecommons org licenses by nc nd 4 0",
    ],
    "cc-by-nc-sa-3.0": ["@cc by nc sa 3 0", f"{_BY} {_NC} {_SA} 3 0"],
    "cc-by-nc-sa-4.0": [
        "@cc by nc sa 4 0",
        f"{_BY} {_NC} {_SA} 4 0",
        "@creativecommons org licenses by nc sa 4 0",
    ],
    "cc-by-nd-4.0": [
        "@cc by nd 4 0",
        f"{_BY} {_ND} 4 0",
        "@creativecommons org licenses by nd 4 0",
    ],
    "cc-by-sa-3.0": [
        "@cc by sa 3 0",
        f"{_BY} {_SA} ({_LICENSE} )?3 0",
        "@creativecommons org licenses by sa 3 0",
    ],
    "cc-by-sa-4.0": [
        "@cc by sa 4 0",
        f"{_BY} {_SA} ({_LICENSE} )?4 0",
        "@creativecommons org licenses by sa 4 0",
    ],
    "cc0-1.0": [
        "@cc0( 1 0)?",
        "creative @commons zero",
        "@creativecommons org publicdomain zero",
    ],
    "cddl-1.0": [
        f"common development and @distribution {_LICENSE} {_VERSION_PREFIX}1 0",
        "@cddl 1 0",
    ],
    "cecill-2.1": [f"@cecill {_VERSION_PREFIX}2 1"],
    "elastic-2.0": [f"@elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"],
    "epl-1.0": [f"@eclipse public {_LICENSE} {_VERSION_PREFIX}1 0", "@epl 1 0"],
    "epl-2.0": [f"@eclipse public {_LICENSE} {_VERSION_PREFIX}2 0", "@epl 2 0"],
    "eupl-1.2": [
        f"european union public @(license|licence) {_VERSION_PREFIX}1 2",
        f"@eupl {_VERSION_PREFIX}1 2",
    ],
    "gfdl-1.2": [
        f"@gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
        f"@gfdl {_VERSION_PREFIX}1 2",
    ],
    "gfdl-1.3": [
        f"@gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
        f"@gfdl {_VERSION_PREFIX}1 3",
    ],
    "gpl-2.0": [
        f"general public @(license|licence) {_VERSION_PREFIX}2( 0)?",
        f"{_GPL} {_PUBLISHED} 2",
        f"@gpl {_VERSION_PREFIX}2( 0)?",
        "@(gplv2|gpl2)",
    ],
    "gpl-3.0": [
        f"general public @(license|licence) {_VERSION_PREFIX}3( 0)?",
        f"{_GPL} {_PUBLISHED} 3",
        f"@gpl {_VERSION_PREFIX}3( 0)?",
        "@(gplv3|gpl3)",
    ],
    "lgpl-2.0": [
        f"@library {_GPL} {_VERSION_PREFIX}2( 0)?",
        f"library {_GPL} {_PUBLISHED} 2",
        "@lgpl 2 0",
    ],
    "lgpl-2.1": [
        f"@lesser {_GPL} {_VERSION_PREFIX}2 1",
        f"lesser {_GPL} {_PUBLISHED} 2 1",
        f"@lgpl {_VERSION_PREFIX}2 1",
        "@lgplv2 1",
    ],
    "lgpl-3.0": [
        f"@lesser {_GPL} {_VERSION_PREFIX}3( 0)?",
        f"lesser {_GPL} {_PUBLISHED} 3",
        f"@lgpl {_VERSION_PREFIX}3( 0)?",
        "@(lgplv3|lgpl3)",
    ],
    "lppl-1.3c": [
        f"@latex project public {_LICENSE} {_VERSION_PREFIX}1 3c",
        "@lppl 1 3c",
    ],
    "mit": ["@spdx license identifier mit", "@opensource org licenses? mit"],
    "mpl-1.1": [
        f"@mozilla public {_LICENSE} {_VERSION_PREFIX}1 1",
        f"@mpl {_VERSION_PREFIX}1 1",
    ],
    "mpl-2.0": [
        f"@mozilla public {_LICENSE} {_VERSION_PREFIX}2( 0)?",
        f"@mpl {_VERSION_PREFIX}2 0",
    ],
    "odbl-1.0": [
        f"open @database {_LICENSE} (odbl )?{_VERSION_PREFIX}1 0",
        f"@odbl {_VERSION_PREFIX}1 0",
    ],
    "ofl-1.1": [f"open @font {_LICENSE} {_VERSION_PREFIX}1 1", "@ofl 1 1"],
    "ogl-uk-3.0": [f"open government @licence {_VERSION_PREFIX}3( 0)?"],
}

_VARIANTS = {
    "agpl-3.0-or-later": [
        f"@agpl {_VERSION_PREFIX}3( 0)? or later",
        f"affero {_GPL} {_PUBLISHED} 3 of the",
    ],
    "apache-2.0-with-llvm-exception": [
        f"apache ({_LICENSE} )?{_VERSION_PREFIX}2 0 with @llvm exceptions?"
    ],
    "bsd-2-clause-patent": ["@bsd 2 clause (plus )?patent"],
    "bsd-3-clause-clear": ["@bsd 3 clause clear", f"clear @bsd {_LICENSE}"],
    "gpl-2.0-or-later": [
        f"@gpl {_VERSION_PREFIX}2( 0)? or (any )?later",
        "@gplv2 or (any )?later",
    ],
    "gpl-2.0-with-classpath-exception": [
        "(gplv2|gpl 2 0|version 2) with (the )?@classpath"
    ],
    "gpl-3.0-or-later": [
        f"@gpl {_VERSION_PREFIX}3( 0)? or (any )?later",
        "@gplv3 or (any )?later",
    ],
    "lgpl-2.1-or-later": [f"@lgpl {_VERSION_PREFIX}2 1 or (any )?later"],
    "lgpl-3.0-or-later": [f"@lgpl {_VERSION_PREFIX}3( 0)? or (any )?later"],
    "mit-0": ["mit no @attribution", "@spdx license identifier mit 0"],
}

_LICENSE_PHRASES = {
    "apache-2.0": [
        "you may not use this file except in @compliance with the license",
        "unless required by @applicable law or agreed to in writing",
    ],
    "beerware": ["you can buy me a @beer in return"],
    "bsd": [
        "@redistribution and use in source and binary forms",
        "@redistributions of source code must retain the above copyright",
        "@redistributions in binary form must reproduce the above copyright",
    ],
    "bsd-3-clause": [
        "be used to @endorse or promote products derived from this software"
    ],
    "bsd-4-clause": [
        "all advertising materials @mentioning features or use of this software"
    ],
    "bsl-1.0": [
        "@hereby granted free of charge to any person or organization obtaining"
    ],
    "cc0-1.0": ["has @waived all copyright and related or neighbou?ring rights"],
    "fsfap": [
        "are permitted in any medium without @royalty provided the copyright notice"
    ],
    "gfdl": ["with no @invariant sections no front cover texts"],
    "isc": [
        "distribute this software for any purpose with or without fee is @hereby granted"
    ],
    "mit": [
        "permission is @hereby granted free of charge to any person obtaining a copy",
        "shall be included in all copies or substantial @portions of the software",
    ],
    "mpl-2.0": ["if a copy of the @mpl was not distributed with this file"],
    "non-commercial": [
        "for (personal |educational |research )?(and )?non @commercial (use|purposes) only",
        "(may|must) not be used for (any )?@commercial purposes?",
    ],
    "no-training": [
        "(may|must) not be used (for|to) @(train|training) (ai|machine learning|language models)",
        "rights (are reserved )?(including those )?for text and data @mining",
    ],
    "proprietary": [
        "no part of this (book|publication|work|document|website) may be @reproduced",
        "@(unauthorized|unauthorised) (copying|use|reproduction)( [^ ]+){0,8} prohibited",
        "not be (copied|reproduced|republished)( [^ ]+){0,8} written @(permission|consent)",
    ],
    "unlicense": [
        "this is free and @unencumbered software released into the public domain"
    ],
    "zlib": ["the origin of this software must not be @misrepresented"],
}


def _build_signatures(
    priority: int, patterns: dict[str, list[str]]
) -> tuple[Signature, ...]:
    return tuple(
        Signature(label, priority, p) for label in patterns for p in patterns[label]
    )


SIGNATURES = (
    *_build_signatures(MENTION, _MENTIONS),
    *_build_signatures(FAMILY, _FAMILIES),
    *_build_signatures(VERSION, _VERSIONS),
    *_build_signatures(VARIANT, _VARIANTS),
    *_build_signatures(WORDING, _LICENSE_PHRASES),
)
