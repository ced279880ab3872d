"""Detection rules for common software, data and creative-work licenses.

Patterns are matched against lowercase words joined by single spaces, so "Apache-2.0" is normalized
to ``apache 2 0``. Labels are lowercase SPDX identifiers where one exists.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A regex rule that detects a license.

    Every match of ``pattern`` must contain one of the space-separated ``keywords`` as a whole word.
    """

    label: str
    keywords: str
    pattern: str
    # Confidence, from 0 to 100, that a matching text is under this license.
    priority: int


def _build_rules(
    priority: int, *signatures: tuple[str, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*signature, priority) for signature in signatures)


LICENSE_WORD = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"(?:gnu )?general public {LICENSE_WORD}(?: gpl)?"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE_WORD}(?: lgpl)?"
AGPL = f"(?:gnu )?affero general public {LICENSE_WORD}(?: agpl)?"
GFDL = f"(?:gnu )?free documentation {LICENSE_WORD}"
BY_FSF = "as published by the free software foundation"
OR_LATER = (
    f"(?:of the {LICENSE_WORD} )?or (?:at your option )?(?:any )?later(?: version)?"
)
CC = "creative commons attribution"
CC_URL = "creativecommons org licenses"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_VERSION = "(?: [1-4] [05])?"

# Excerpts from the full license text.
LICENSE_TEXT_RULES = _build_rules(
    100,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "font",
        "permission is hereby granted (?:[a-z]+ ){9}of the font software",
    ),
    (
        "unicode",
        "unicode",
        "permission is hereby granted (?:[a-z]+ ){9}of the unicode data files",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the {GPL} is a free copyleft {LICENSE_WORD} for software",
    ),
    (
        "gpl-2.0",
        "contrast",
        f"by contrast the {GPL} is intended to guarantee your freedom",
    ),
    (
        "agpl-3.0",
        "affero",
        f"the {AGPL} is a free copyleft {LICENSE_WORD} for software",
    ),
    ("lgpl-2.1", "designated", f"the {LGPL} applies to some specially designated"),
    (
        "lgpl-3.0",
        "incorporates",
        f"{LGPL} incorporates the terms and conditions of version 3",
    ),
    (
        "gfdl",
        "textbook",
        f"the purpose of this {LICENSE_WORD} is to make a manual textbook or other",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "eclipse",
        f"program is provided under the terms of this eclipse public {LICENSE_WORD}",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    ("artistic-1.0", "semblance", "maintains some semblance of artistic control over"),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language)?",
    ),
    (
        "psf-2.0",
        "python",
        f"this {LICENSE_WORD} agreement is between the python software foundation",
    ),
    (
        "blessing",
        "forgiveness",
        "may you find forgiveness for yourself and forgive others",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    ("upl-1.0", "lrgrwrks", "listed in the lrgrwrks txt file"),
    (
        "commons-clause",
        "sell",
        f"the {LICENSE_WORD} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "the software to third parties as a hosted or managed service",
    ),
)

# Standard license notices and URLs of license texts.
NOTICE_RULES = _build_rules(
    90,
    (
        "gpl-2.0-or-later",
        "general",
        f"{GPL} {BY_FSF} either {VERSION_PREFIX}2 {OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{GPL} {BY_FSF} either {VERSION_PREFIX}3 {OR_LATER}",
    ),
    (
        "gpl-2.0",
        "general",
        f"{GPL} (?:{VERSION_PREFIX}2 {BY_FSF}|{BY_FSF} {VERSION_PREFIX}2)",
    ),
    (
        "gpl-3.0",
        "general",
        f"{GPL} (?:{VERSION_PREFIX}3 {BY_FSF}|{BY_FSF} {VERSION_PREFIX}3)",
    ),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF} either {VERSION_PREFIX}2 {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF} either {VERSION_PREFIX}2 1 {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{LGPL} {BY_FSF} either {VERSION_PREFIX}3 {OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "lesser library",
        f"{LGPL} (?:{VERSION_PREFIX}2 1 {BY_FSF}|{BY_FSF} {VERSION_PREFIX}2 1)",
    ),
    (
        "lgpl-3.0",
        "lesser library",
        f"{LGPL} (?:{VERSION_PREFIX}3 {BY_FSF}|{BY_FSF} {VERSION_PREFIX}3)",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{AGPL} {BY_FSF} either {VERSION_PREFIX}3 {OR_LATER}",
    ),
    (
        "agpl-3.0",
        "affero",
        f"{AGPL} (?:{VERSION_PREFIX}3 {BY_FSF}|{BY_FSF} {VERSION_PREFIX}3)",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("bsd", "bsd", f"source code is governed by a bsd style {LICENSE_WORD}"),
    ("mit", "governed", f"source code is governed by an? mit style {LICENSE_WORD}"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser) (?:html|txt)"),
    ("agpl", "gnu", "gnu org licenses agpl (?:html|txt)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("edl-1.0", "eclipse", "eclipse org org documents edl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa{CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa{CC_VERSION}"),
    ("cc-by", "creativecommons", f"{CC_URL} by{CC_VERSION}"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# License names that include a version or variant.
VARIANT_RULES = _build_rules(
    80,
    ("gpl-1.0", "general gpl", f"(?:{GPL}|gpl) {VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general gpl gplv2", f"(?:{GPL}|gpl) {VERSION_PREFIX}2(?: 0)?|gplv2"),
    ("gpl-3.0", "general gpl gplv3", f"(?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)?|gplv3"),
    (
        "gpl-2.0-or-later",
        "general gpl gplv2",
        f"(?:(?:{GPL}|gpl) {VERSION_PREFIX}2(?: 0)?|gplv2) {OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general gpl gplv3",
        f"(?:(?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)?|gplv3) {OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "general lgpl lgplv2",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2(?: 0)?|lgplv2",
    ),
    (
        "lgpl-2.1",
        "general lgpl lgplv2",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2 1|lgplv2 1",
    ),
    (
        "lgpl-3.0",
        "general lgpl lgplv3",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}3(?: 0)?|lgplv3",
    ),
    (
        "lgpl-2.0-or-later",
        "general lgpl",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "general lgpl",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}2 1 {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "general lgpl",
        f"(?:{LGPL}|lgpl) {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("agpl-1.0", "affero agpl", f"(?:{AGPL}|agpl) {VERSION_PREFIX}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:{AGPL}|agpl) {VERSION_PREFIX}3(?: 0)?|agplv3",
    ),
    (
        "agpl-3.0-or-later",
        "affero agpl",
        f"(?:{AGPL}|agpl) {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("gfdl-1.1", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{GFDL}|gfdl) {VERSION_PREFIX}1 3"),
    (
        "apache-1.0",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 0",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE_WORD}|(?:identifier|{LICENSE_WORD}|under) apache 2 0",
    ),
    ("mit", "identifier", f"spdx {LICENSE_WORD} identifier mit"),
    (
        "mit-0",
        "attribution identifier",
        f"mit no attribution|spdx {LICENSE_WORD} identifier mit 0",
    ),
    ("isc", "isc", f"spdx {LICENSE_WORD} identifier isc"),
    ("zlib", "zlib", f"spdx {LICENSE_WORD} identifier zlib"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-1-clause", "bsd", "bsd 1 clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {LICENSE_WORD}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE_WORD}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE_WORD}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE_WORD}",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE_WORD}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {LICENSE_WORD}|epl) {VERSION_PREFIX}2 0",
    ),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 0"),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {LICENSE_WORD}|afl) {VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {LICENSE_WORD}|afl) {VERSION_PREFIX}3 0",
    ),
    (
        "osl-2.1",
        "software osl",
        f"(?:open software {LICENSE_WORD}|osl) {VERSION_PREFIX}2 1",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {LICENSE_WORD}|osl) {VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {LICENSE_WORD}|ecl) {VERSION_PREFIX}2 0",
    ),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {LICENSE_WORD}|apsl) {VERSION_PREFIX}2 0",
    ),
    (
        "bsl-1.0",
        "boost bsl",
        f"(?:boost software {LICENSE_WORD}|bsl) {VERSION_PREFIX}1 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {LICENSE_WORD}|busl) {VERSION_PREFIX}1 1",
    ),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {LICENSE_WORD} {VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "ofl-1.1",
        "font ofl",
        f"(?:(?:sil )?open font {LICENSE_WORD}|ofl) {VERSION_PREFIX}1 1",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {LICENSE_WORD}|lppl) {VERSION_PREFIX}1 3[abc]?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE_WORD}|zpl) {VERSION_PREFIX}2 1"),
    (
        "php-3.01",
        "php",
        f"php {LICENSE_WORD} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE_WORD}",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE_WORD} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {VERSION_PREFIX}2(?: 0)?"),
    (
        "ogl-uk-2.0",
        "government ogl",
        f"(?:open government {LICENSE_WORD}|ogl uk) {VERSION_PREFIX}2 0",
    ),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LICENSE_WORD}|ogl uk) {VERSION_PREFIX}3 0",
    ),
    ("ogl-canada-2.0", "canada", f"open government {LICENSE_WORD} canada"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE_WORD} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {LICENSE_WORD} agreement|cdla) sharing",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("cern-ohl-p-2.0", "ohl", "cern ohl p"),
    ("cern-ohl-s-2.0", "ohl", "cern ohl s"),
    ("cern-ohl-w-2.0", "ohl", "cern ohl w"),
    ("cc-by-nc-nd", "cc commons", f"(?:cc by nc nd|{CC} {NC} {ND}){CC_VERSION}"),
    ("cc-by-nc-sa", "cc commons", f"(?:cc by nc sa|{CC} {NC} {SA}){CC_VERSION}"),
    ("cc-by-nc", "cc commons", f"(?:cc by nc|{CC} {NC}){CC_VERSION}"),
    ("cc-by-nd", "cc commons", f"(?:cc by nd|{CC} {ND}){CC_VERSION}"),
    ("cc-by-sa", "cc commons", f"(?:cc by sa|{CC} {SA}){CC_VERSION}"),
    ("cc-by", "cc commons", f"(?:cc by|{CC}) [1-4] [05]"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
    ("cc-by-nd", "modification", "attribution pas de modification"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?derivadas",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

# Unversioned license names.
NAME_RULES = _build_rules(
    60,
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "license", "mit license"),
    ("gpl", "gnu", "gnu (?:gpl|general public licence|public license)"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("lgpl", "lesser library lgpl", f"{LGPL}|gnu lgpl"),
    ("agpl", "affero agpl", f"{AGPL}|gnu agpl"),
    ("gfdl", "documentation fdl", f"{GFDL}|gnu fdl"),
    ("gfdl", "gnu", "gnu lizenz für freie dokumentation"),
    (
        "apache",
        "apache",
        "apache (?:licence|lizenz|software license)|licen(?:ce|cia) apache",
    ),
    ("mit", "licence licencia", "mit licence|licen(?:ce|cia) mit"),
    ("mit", "expat licensed", f"expat {LICENSE_WORD}|mit licensed|licensed under mit"),
    ("bsd", "bsd", f"bsd (?:style )?{LICENSE_WORD}d?"),
    ("isc", "isc", f"isc {LICENSE_WORD}"),
    ("x11", "x11", f"x11 {LICENSE_WORD}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_WORD}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_WORD}"),
    ("npl", "netscape", f"netscape public {LICENSE_WORD}"),
    ("epl", "eclipse", f"eclipse public {LICENSE_WORD}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {LICENSE_WORD}"),
    ("cpl-1.0", "common", f"common public {LICENSE_WORD}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE_WORD}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE_WORD}"),
    ("eupl", "european", f"european union public {LICENSE_WORD}"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {LICENSE_WORD}"),
    ("afl", "academic", f"academic free {LICENSE_WORD}"),
    ("osl", "software", f"open software {LICENSE_WORD}"),
    ("apsl", "apple", f"apple public source {LICENSE_WORD}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE_WORD}"),
    ("spl-1.0", "sun", f"sun public {LICENSE_WORD}"),
    ("sissl", "sun", f"sun industry standards source {LICENSE_WORD}"),
    ("lpl", "lucent", f"lucent public {LICENSE_WORD}"),
    ("qpl-1.0", "q", f"q public {LICENSE_WORD}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE_WORD}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE_WORD}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE_WORD}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE_WORD}"),
    ("busl-1.1", "business", f"business source {LICENSE_WORD}"),
    ("sspl-1.0", "server", f"server side public {LICENSE_WORD}"),
    ("fsl", "functional", f"functional source {LICENSE_WORD}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE_WORD}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE_WORD}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_WORD}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE_WORD}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE_WORD}"),
    ("php", "php", f"php {LICENSE_WORD}"),
    ("ruby", "ruby", f"ruby {LICENSE_WORD}"),
    ("vim", "vim", f"vim {LICENSE_WORD}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_WORD}"),
    ("openssl", "openssl", f"openssl {LICENSE_WORD}"),
    ("oldap", "openldap", f"openldap public {LICENSE_WORD}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_WORD}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE_WORD}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE_WORD}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_WORD}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software )?(?:and )?(?:document )?(?:notice and )?{LICENSE_WORD}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_WORD}(?: agreement)?"),
    ("zpl", "zope", f"zope public {LICENSE_WORD}"),
    ("lppl", "latex", f"latex project public {LICENSE_WORD}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_WORD}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE_WORD}"),
    ("mulanpsl", "mulan", f"mulan permissive software {LICENSE_WORD}"),
    ("cern-ohl", "cern", f"cern open hardware {LICENSE_WORD}"),
    ("odbl-1.0", "database", f"open database {LICENSE_WORD}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE_WORD}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE_WORD}"),
    ("ogl", "government", f"open government {LICENSE_WORD}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("nlod", "norwegian", f"norwegian {LICENSE_WORD} for open government data"),
    ("opl-1.0", "publication", f"open publication {LICENSE_WORD}"),
    ("lal", "art", f"free art {LICENSE_WORD}|licence art libre"),
    ("openrail", "openrail rail", "(?:creativeml|bigscience|bigcode) open ?rail"),
    ("cc-by", "commons", "creative commons (?:attribution|namensnennung|atribución)"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    ("unlicense", "unlicense", "the unlicense"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
)

# Abbreviations and boilerplate phrases that can appear in texts not under the license.
HINT_RULES = _build_rules(
    30,
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("cc0-1.0", "cc0", "cc0"),
    ("creative-commons", "commons", "creative commons"),
    ("public-domain", "domain gemeinfrei", "public domain|gemeinfrei"),
    ("public-domain", "domaine dominio", "domaine public|dominio público"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE_WORD} agreement"),
    ("proprietary", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("proprietary", "copying", "unauthori[sz]ed copying of this [a-z]+"),
    ("non-commercial", "commercial noncommercial", f"for {NC} (?:use|purposes) only"),
)

RULES = LICENSE_TEXT_RULES + NOTICE_RULES + VARIANT_RULES + NAME_RULES + HINT_RULES
