"""Signature rules of the licence scan.

Every pattern is written for normalised text: lower-case words with one space between them, so that `Apache License,
Version 2.0` reads ``apache license version 2 0``. Rules are built from the three tables below and are in order of
precedence: licence texts, then tags, then statements of licensing, then names alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``keyword`` is a word that every match holds; ``level`` is 0 for the surest kind of evidence."""

    label: str
    keyword: str
    pattern: str
    level: int


TEXT, TAG, STATEMENT, NAME = range(4)

#: Label, keyword and passage of licence texts and of the notices that files carry.
PASSAGES = (
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "permission", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "subject", "this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived", "to the extent possible under law (?:[^ ]+ ){1,12}waived all copyright"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("proprietary", "unauthorized", "unauthorized copying of this file via any medium is strictly prohibited"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)

#: Label, keyword, name and versions of each licence.
LICENCES = (
    ("gpl", "gnu", "gnu (?:general public licen[cs]e|gpl)", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", "gpl", ("2.0", "3.0")),
    ("gpl-2.0", "gplv2", "gplv2", ()),
    ("gpl-3.0", "gplv3", "gplv3", ()),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e", ("2.1", "3.0")),
    ("lgpl", "library", "gnu library general public licen[cs]e", ("2.0",)),
    ("lgpl", "lgpl", "lgpl", ("2.1", "3.0")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ("1.0", "3.0")),
    ("agpl", "agpl", "agpl", ("3.0",)),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("apache", "apache", "apache (?:software )?licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mit", "mit", "mit licen[cs]e", ()),
    ("mit", "expat", "expat licen[cs]e", ()),
    ("x11", "x11", "x11 licen[cs]e", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", ()),
    ("0bsd", "bsd", "(?:zero|0) clause bsd(?: licen[cs]e)?", ()),
    ("bsd-2-clause", "clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?", ()),
    ("bsd-2-clause", "simplified", "simplified bsd licen[cs]e", ()),
    ("bsd-3-clause", "clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "revised", "(?:new|revised) bsd licen[cs]e", ()),
    ("bsd-4-clause", "clause", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?", ()),
    ("isc", "isc", "isc licen[cs]e", ()),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mpl", "mpl", ("1.1", "2.0")),
    ("npl", "netscape", "netscape public licen[cs]e", ("1.0", "1.1")),
    ("epl", "eclipse", "eclipse public licen[cs]e", ("1.0", "2.0")),
    ("edl", "eclipse", "eclipse distribution licen[cs]e", ("1.0",)),
    ("cddl", "cddl", "cddl", ("1.0", "1.1")),
    ("cddl", "common", "common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("cpl", "common", "common public licen[cs]e", ("1.0",)),
    ("cpal", "attribution", "common public attribution licen[cs]e", ("1.0",)),
    ("ipl", "ibm", "ibm public licen[cs]e", ("1.0",)),
    ("spl", "sun", "sun public licen[cs]e", ("1.0",)),
    ("apsl", "apple", "apple public source licen[cs]e", ("1.0", "1.1", "1.2", "2.0")),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", ()),
    ("artistic", "artistic", "(?:the )?artistic licen[cs]e", ("1.0", "2.0")),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", ()),
    ("libpng", "libpng", "libpng licen[cs]e", ("2.0",)),
    ("bsl", "boost", "boost software licen[cs]e", ("1.0",)),
    ("psf", "python", "python software foundation licen[cs]e", ("2.0",)),
    ("php", "php", "php licen[cs]e", ("3.0", "3.01")),
    ("ruby", "ruby", "ruby licen[cs]e", ()),
    ("vim", "vim", "vim licen[cs]e", ()),
    ("tcl", "tcl", "tcl(?: tk)? licen[cs]e", ()),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ()),
    ("openssl", "openssl", "openssl licen[cs]e", ()),
    ("openldap", "openldap", "openldap public licen[cs]e", ("2.8",)),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source licen[cs]e", ()),
    ("w3c", "w3c", "w3c software (?:notice and )?licen[cs]e", ()),
    ("zpl", "zope", "zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    ("lppl", "latex", "latex project public licen[cs]e", ("1.0", "1.1", "1.2", "1.3")),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("ftl", "freetype", "freetype (?:project )?licen[cs]e", ()),
    ("eupl", "european", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("eupl", "eupl", "eupl", ("1.1", "1.2")),
    ("cecill", "cecill", "cecill(?: licen[cs]e)?", ("1.0", "2.0", "2.1")),
    ("qpl", "q", "q public licen[cs]e", ("1.0",)),
    ("osl", "open", "open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", "academic free licen[cs]e", ("1.1", "2.0", "2.1", "3.0")),
    ("ecl", "educational", "educational community licen[cs]e", ("1.0", "2.0")),
    ("rpl", "reciprocal", "reciprocal public licen[cs]e", ("1.1", "1.5")),
    ("upl", "universal", "universal permissive licen[cs]e", ("1.0",)),
    ("mulanpsl", "mulan", "mulan permissive software licen[cs]e", ("1.0", "2.0")),
    ("blueoak", "oak", "blue oak model licen[cs]e", ("1.0",)),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e", ()),
    ("json", "json", "json licen[cs]e", ()),
    ("unicode", "unicode", "unicode licen[cs]e", ("3.0",)),
    ("wtfpl", "wtfpl", "wtfpl", ("1.0", "2.0")),
    ("unlicense", "unlicense", "(?:the )?unlicense", ()),
    ("sspl", "server", "server side public licen[cs]e", ("1.0",)),
    ("busl", "business", "business source licen[cs]e", ("1.1",)),
    ("elastic", "elastic", "elastic licen[cs]e", ("2.0",)),
    ("polyform-noncommercial", "polyform", "polyform noncommercial licen[cs]e", ("1.0",)),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e", ("2.1", "3.0")),
    ("openrail", "openrail", "openrail(?: m)?(?: licen[cs]e)?", ()),
    ("bigscience-rail", "bigscience", "bigscience (?:open )?rail licen[cs]e", ("1.0",)),
    ("llama", "llama", "llama (?:[0-9]+ )*community licen[cs]e", ()),
    ("odbl", "database", "open database licen[cs]e", ("1.0",)),
    ("odc-by", "commons", "open data commons attribution licen[cs]e", ("1.0",)),
    ("pddl", "dedication", "public domain dedication and licen[cs]e", ("1.0",)),
    ("cdla-permissive", "community", "community data licen[cs]e agreement permissive", ("1.0", "2.0")),
    ("cdla-sharing", "community", "community data licen[cs]e agreement sharing", ("1.0",)),
    ("ogl-uk", "government", "open government licen[cs]e", ("1.0", "2.0", "3.0")),
    ("cc0", "cc0", "cc0", ("1.0",)),
    ("cc0", "zero", "creative commons zero", ("1.0",)),
    ("public-domain", "domain", "(?:in|into|to) the public domain", ()),
)

#: Terms of the Creative Commons licences as the short form and the long form name them; each licence has five versions.
COMMONS_TERMS = (
    ("by", "by", "attribution"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative|ative works|s|atives)"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative|ative works|s|atives)"),
)
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

LICENSED = ("(?:licen[cs]ed|released|distributed|available|published|provided|shared|covered) (?:under|by) "
            "(?:(?:the|a) )?(?:terms (?:and conditions )?of )?(?:(?:the|a) )?")


def version_pattern(version: str) -> str:
    """``2.0`` as texts write it after a name: `2`, `2.0`, `v2`, `version 2.0`."""
    major, minor = version.split(".")
    return f"(?: version| v)? ?v?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")


def licence_rules() -> list[Rule]:
    """All rules in order of precedence."""
    commons = [(f"cc-{terms}", word, f"{first} {named}(?: international)?", COMMONS_VERSIONS)
               for terms, short, long in COMMONS_TERMS
               for word, first, named in (("cc", "cc", short), ("creative", "creative commons", long))]
    named = [(label if version is None else f"{label}-{version}", keyword,
              f"(?:{name})" + ("" if version is None else version_pattern(version)))
             for label, keyword, name, versions in (*LICENCES, *commons) for version in (None, *versions)]
    labels = dict.fromkeys(label for label, _, _ in named)
    return [
        *(Rule(label, keyword, passage, TEXT) for label, keyword, passage in PASSAGES),
        *(Rule(label, "spdx", "spdx licen[cs]e identifier " + " ".join(re.findall("[a-z0-9]+", label)), TAG) for label in labels),
        *(Rule(label, keyword, LICENSED + name, STATEMENT) for label, keyword, name in named),
        *(Rule(label, keyword, name, NAME) for label, keyword, name in named),
    ]
