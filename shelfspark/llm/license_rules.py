"""License detection rules covering full names, abbreviations, URLs and license text excerpts.

Patterns are regular expressions over lowercase tokens joined by single spaces, so `Apache-2.0` is
normalised to `apache 2 0`. A pattern matches whole tokens and must require at least one of its
rule's keywords.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule with a priority from 0 to 100. Unlabelled rules only suppress other matches.

    `keywords` is space-separated; the rule only runs on documents containing at least one of them.
    """

    priority: int
    label: str | None
    keywords: str
    pattern: str


DENIAL = 100
WORDING = 95
VERSIONED = 90
NAMED = 75
RESERVATION = 60
HINT = 30

LICENSE = "licen[sc]e"
LICENSED = "(?:licen[sc]ed|released|distributed|published|available)"
VERSION_PREFIX = "(?:version |ver |v ?)?"
LICENSE_KEYWORDS = "license licence"

# Negated license statements and common false positives.
NEGATIONS = (
    (
        None,
        "licensed licenced",
        f"(?:not|never|no longer) {LICENSED} under(?: the| an?)? [^ ]+",
    ),
    (None, "released", "(?:not|never|no longer) released under(?: the| an?)? [^ ]+"),
    (None, "incompatible", "incompatible with(?: the)? [^ ]+"),
    (None, "domain", "not (?:yet )?(?:in the )?public domain"),
    (None, "domain", "public domain names?"),
    (
        None,
        LICENSE_KEYWORDS,
        f"(?:driver s|drivers?|driving|fishing|marriage|liquor) {LICENSE}",
    ),
    (None, "artistic", f"(?:takes?|took|taken|taking|some) artistic {LICENSE}"),
)

# Distinctive excerpts from license texts.
LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the [^ ]+",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,16} may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "the names apache and apache software foundation must not be used",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization",
        "granted free of charge to any person or organization obtaining",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "supporting",
        "copyright notice and this permission notice appear in supporting",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available from"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("perl", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "verbatim",
        "verbatim",
        "verbatim copying and distribution of this entire [^ ]+ (?:is|are)",
    ),
)

# License names that identify a specific version or variant.
VERSIONED_NAMES = (
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?(?:{LICENSE} )?{VERSION_PREFIX}2 0",
    ),
    (
        "apache-2",
        "apache",
        f"apache (?:(?:software )?{LICENSE} {VERSION_PREFIX}2|{VERSION_PREFIX}2 {LICENSE})",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    ("apache-1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 0"),
    ("mit", "mit", f"under (?:the terms of )?(?:the |an )?mit {LICENSE}"),
    ("mit", "mit", "(?:spdx license identifier|opensource org licenses?) mit"),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {LICENSE}|spdx license identifier mit 0",
    ),
    ("isc", "isc", "(?:spdx license identifier|opensource org licenses?) isc"),
    ("zlib", "zlib", "(?:spdx license identifier|opensource org licenses?) zlib"),
    ("0bsd", "0bsd bsd", "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|4 clause bsd|(?:original|old) bsd {LICENSE}",
    ),
    (
        "mpl-2",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    (
        "epl-1",
        "eclipse epl",
        f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0|legal epl v10",
    ),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    ("cddl-1", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    ("artistic-2", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic (?:{LICENSE} )?{VERSION_PREFIX}1 0"),
    ("afl-3", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION_PREFIX}3 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {VERSION_PREFIX}2 1"),
    ("osl-3", "software osl", f"(?:open software {LICENSE}|osl) {VERSION_PREFIX}3 0"),
    (
        "ecl-2",
        "educational ecl",
        f"(?:educational community {LICENSE}|ecl) {VERSION_PREFIX}2 0",
    ),
    (
        "bsl-1",
        "boost bsl",
        f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?|bsl 1 0",
    ),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {LICENSE}|busl) {VERSION_PREFIX}1 1",
    ),
    ("elastic-2", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("ofl-1.1", "font ofl", f"(?:open font {LICENSE}|ofl) {VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {LICENSE}|lppl) {VERSION_PREFIX}1 3[abc]?",
    ),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {VERSION_PREFIX}2 1"),
    (
        "apsl-2",
        "apple apsl",
        f"(?:apple public source {LICENSE}|apsl) {VERSION_PREFIX}2 0",
    ),
    (
        "php-3",
        "php",
        f"php {LICENSE} {VERSION_PREFIX}3 01?|version 3 01? of the php {LICENSE}",
    ),
    ("cecill-2", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2(?: [01])?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2", "mulan mulanpsl", f"mulan ?psl {VERSION_PREFIX}2(?: 0)?"),
    (
        "ogl-uk-3",
        "government ogl",
        f"(?:open government {LICENSE}|ogl uk) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada", "canada", f"open government {LICENSE} canada"),
    ("etalab-2", "ouverte etalab", f"(?:licence ouverte|etalab) {VERSION_PREFIX}2 0"),
    (
        "dl-de-by-2",
        "datenlizenz dl",
        "datenlizenz deutschland namensnennung|dl de by 2 0",
    ),
    ("dl-de-zero-2", "datenlizenz dl", "datenlizenz deutschland zero|dl de zero 2 0"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc0", "cc0 zero", "cc0(?: 1 0)?|(?:creative commons|cc) zero"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("public-domain", "publicdomain", "creativecommons org publicdomain mark"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
)

# Unversioned license names.
NAMES = (
    (
        "mit",
        "mit",
        f"mit (?:style )?{LICENSE}d?|{LICENSE} mit|{LICENSED} under (?:the )?mit",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit", "licencia licenza licença", "licen(?:cia|za|ça) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?|{LICENSE} bsd"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cddl", "development", f"common development and distribution {LICENSE}"),
    ("cpl", LICENSE_KEYWORDS, f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("spl", "sun", f"sun public {LICENSE}"),
    ("sissl", "standards", f"sun industry standards source {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", LICENSE_KEYWORDS, f"open software {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("sspl", "server sspl", f"server side public {LICENSE}|sspl {VERSION_PREFIX}1"),
    ("busl", "business", f"business source {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    (
        "commons-clause",
        "commons",
        f"commons clause {LICENSE}|with (?:the )?commons clause",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("python", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{LICENSE}"),
    ("erlang", "erlang", f"erlang public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("qpl", LICENSE_KEYWORDS, f"q public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?(?:data files and software )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:notice and |and document )?{LICENSE}",
    ),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("cecill", "cecill", f"cecill (?:free software )?{LICENSE}|licence cecill"),
    ("mulanpsl", "mulan", f"mulan permissive software {LICENSE}"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("parity", "parity", f"parity public {LICENSE}"),
    ("prosperity", "prosperity", f"prosperity public {LICENSE}"),
    ("cal", "autonomy", f"cryptographic autonomy {LICENSE}"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beer ?ware {LICENSE}"),
    ("json", "json", f"the json {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {LICENSE}"),
    ("ipa", "ipa", f"ipa font {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {LICENSE}|ohl)"),
    ("tapr-ohl", "tapr", f"tapr open hardware {LICENSE}"),
    ("solderpad", "solderpad", f"solderpad hardware {LICENSE}"),
    ("odbl", "database odbl", f"open database {LICENSE}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {LICENSE}|odc by"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("cdla", "community", f"community data {LICENSE} agreement"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {LICENSE}"),
    ("nlod", "norwegian", f"norwegian {LICENSE} for open government data"),
    ("etalab", "ouverte", "licence ouverte"),
    ("free-art", LICENSE_KEYWORDS, f"free art {LICENSE}|licence art libre"),
    ("open-publication", "publication", f"open publication {LICENSE}"),
    ("open-game", LICENSE_KEYWORDS, f"open gam(?:e|ing) {LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{LICENSE}"),
    ("openrail", "openrail rail", f"openrail|open rail (?:m )?{LICENSE}"),
    ("gpl", "générale", "licence publique générale (?:gnu|de gnu)"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "(?:work|file|code|text|image) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
)

# Notices that reserve rights or restrict use.
RIGHTS_RESERVED_NOTICES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[żz]one"),
    ("all-rights-reserved", "защищены", "[Вв]се права защищены"),
    ("all-rights-reserved", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "prohibited", "unauthori[sz]ed copying(?: [^ ]+){0,8} prohibited"),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    ("no-redistribution", "redistributed", "may not be(?: [^ ]+){0,5} redistributed"),
    (
        "non-commercial",
        "commercial noncommercial",
        "non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-mining",
        "mining",
        "text and data mining(?: [^ ]+){0,8} (?:reserved|prohibited)",
    ),
)

# Generic license mentions, reported only when no more specific match overlaps them.
HINTS = (
    ("creative-commons", "commons", f"creative commons {LICENSE}d?"),
    ("creative-commons", "commons", "licen[cs]i?[ae] creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("other", "spdx", "spdx license identifier [^ ]+"),
    (
        "other",
        LICENSE_KEYWORDS,
        f"{LICENSED} under (?:the|an?)(?: [^ ]+){{1,6}}? {LICENSE}",
    ),
)

# GNU licenses as (abbreviation, name pattern, published versions).
GNU_LICENSES = (
    ("gpl", "(?:gnu general|gnu|general) public", ("1", "2", "3")),
    ("lgpl", "(?:gnu )?(?:lesser|library) (?:general )?public", ("2", "2.1", "3")),
    ("agpl", "(?:gnu )?affero (?:general )?public", ("1", "3")),
    ("gfdl", "(?:gnu )?free documentation", ("1.1", "1.2", "1.3")),
)

# Full-name patterns for the Creative Commons conditions, and their published combinations.
CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")


def _build_gnu_rules() -> Iterator[Rule]:
    for abbr, name, versions in GNU_LICENSES:
        title = f"{name} {LICENSE}"
        yield Rule(NAMED, abbr, LICENSE_KEYWORDS, title)
        yield Rule(
            NAMED, abbr, abbr, f"(?:gnu|under|under the) {abbr}|{abbr} {LICENSE}d?"
        )
        for version in versions:
            label = f"{abbr}-{version}"
            version_pattern = version.replace(".", " ")
            notice = f"{title} as published by the free software foundation (?:either )?{VERSION_PREFIX}{version_pattern}"
            yield Rule(VERSIONED, label, "foundation", notice)
            yield Rule(
                VERSIONED,
                label,
                LICENSE_KEYWORDS,
                f"{title} (?:{abbr} )?{VERSION_PREFIX}{version_pattern}",
            )
            yield Rule(
                VERSIONED,
                label,
                LICENSE_KEYWORDS,
                f"version {version_pattern} of the {title}",
            )
            keywords = f"{abbr} {abbr}v{version_pattern[0]} {abbr}{version_pattern[0]}"
            yield Rule(
                VERSIONED, label, keywords, f"{abbr} ?{VERSION_PREFIX}{version_pattern}"
            )


def _build_creative_commons_rules() -> Iterator[Rule]:
    for codes in CC_LICENSES:
        label = f"cc {codes}".replace(" ", "-")
        full_name = " ".join(CC_CONDITIONS[code] for code in codes.split())
        version_pattern = "[1-4] [05] (?:international|unported|generic)"
        yield Rule(VERSIONED, label, "cc", f"cc {codes}")
        yield Rule(
            VERSIONED, label, "commons", f"creative commons (?:{full_name}|{codes})"
        )
        yield Rule(VERSIONED, label, "attribution", f"{full_name} {version_pattern}")
        yield Rule(
            VERSIONED, label, "creativecommons", f"creativecommons org licenses {codes}"
        )


SIGNATURES = (
    *(Rule(DENIAL, *entry) for entry in NEGATIONS),
    *(Rule(WORDING, *entry) for entry in LICENSE_TEXTS),
    *(Rule(VERSIONED, *entry) for entry in VERSIONED_NAMES),
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
    *(Rule(NAMED, *entry) for entry in NAMES),
    *(Rule(RESERVATION, *entry) for entry in RIGHTS_RESERVED_NOTICES),
    *(Rule(HINT, *entry) for entry in HINTS),
)
