"""Signatures of licence notices, in order of priority.

Patterns run over texts whose words are lower-cased and joined by single
spaces ("Apache License, Version 2.0" reads "apache license version 2 0").
Each signature has a keyword; only texts that contain it are searched.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str
    certainty: float


# Phrases whose every occurrence is counted.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword and names of each licence.
NAMES = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("agpl", "agpl", "(?:gnu )?agpl(?:v?[0-9])?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library", "gnu library general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v?[0-9])?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v?[0-9])?"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("mit", "mit", "(?:mit|expat) (?:style )?licen[cs]e"),
    ("bsd", "bsd", "(?:(?:modified|new|simplified|revised|[0-4] clause) )?bsd (?:style )?licen[cs]e"),
    ("bsd", "clause bsd", "[0-4] clause bsd"),
    ("isc", "isc", "isc licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl", "eclipse", "eclipse (?:public|distribution) licen[cs]e"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("artistic", "artistic", "(?:perl )?artistic licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: licen[cs]e)?"),
    ("odbl", "open database", "open database licen[cs]e"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e"),
    ("psf", "python", "python software foundation licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa (?:open source )?licen[cs]e"),
    ("afl", "academic free", "academic free licen[cs]e"),
    ("osl", "open software", "open software licen[cs]e"),
    ("busl", "business source", "business source licen[cs]e"),
    ("sspl", "server side", "server side public licen[cs]e"),
    ("elastic", "elastic", "elastic licen[cs]e"),
    ("upl", "universal permissive", "universal permissive licen[cs]e"),
    ("ogl", "open government", "open government licen[cs]e"),
    ("rail", "responsible ai", "(?:creativeml )?(?:open )?responsible ai licen[cs]e"),
    ("llama", "llama", "llama [0-9 ]*community licen[cs]e"),
]

# Identifiers and word orders that name a licence without the word "licence".
IDENTIFIERS = [
    ("apache", "apache", "apache(?: software)?(?: v| version)? (?:1 [01]|2 0)(?: licen[cs]e)?"),
    ("apache", "apache", "apache v2(?: 0)?(?: licen[cs]e)?"),
    ("apache", "asl", "asl 2 0"),
    ("bsd", "bsd", "bsd [0-4] clause(?: (?:clear|new|original|patent|revised|simplified|modified|or))*(?: licen[cs]e)?"),
    ("bsd", "bsd", "(?:two|three|four) clause bsd(?: licen[cs]e)?"),
    ("bsd", "0bsd", "0bsd"),
    ("mit", "mit", "mit (?:0|no attribution)(?: licen[cs]e)?"),
    ("mpl", "mpl", "mpl(?: v| version)? ?(?:1 [01]|2 0)"),
    ("epl", "epl", "epl(?: v| version)? ?[12] 0"),
    ("epl", "edl", "edl 1 0"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cpl", "cpl", "cpl 1 0"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl(?: 1 [1-3])?"),
    ("ms-pl", "ms pl", "ms pl"),
    ("ms-rl", "ms rl", "ms rl"),
    ("artistic", "artistic", "artistic [12] 0(?: perl)?"),
    ("boost", "bsl", "bsl 1 0"),
    ("ofl", "ofl", "(?:sil )?ofl(?: 1 [01])?"),
    ("eupl", "eupl", "eupl(?: v?1 [0-2])?"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odc-by", "odc by", "odc by(?: 1 0)?"),
    ("psf", "psf", "psf(?: licen[cs]e| 2 0)"),
    ("afl", "afl", "afl [1-3] [0-2]"),
    ("osl", "osl", "osl [1-3] [01]"),
    ("busl", "busl", "busl(?: 1 1)?"),
    ("sspl", "sspl", "sspl(?: v?1(?: 0)?)?"),
    ("upl", "upl", "upl 1 0"),
    ("ogl", "ogl", "ogl(?: uk| canada)? [1-3] 0"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("rail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
]

# Names too short to stand alone: they count after a grant or the word "licence".
SHORT_NAMES = [
    ("mit", "mit", "(?:mit|expat)(?! (?:de[mnr]|eine[mnr]?|ihre[mnr]?) )"),  # "mit" is also German for "with"
    ("bsd", "bsd", "bsd(?: style)?"),
    ("isc", "isc", "isc"),
    ("apache", "apache", "apache"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("ncsa", "ncsa", "ncsa"),
    ("x11", "x11", "x11"),
]

# Identifiers that count after an SPDX tag only.
TAGGED_NAMES = [
    ("postgresql", "postgresql"),
    ("openssl", "openssl"),
    ("php", "php(?: 3 01?)?"),
    ("ruby", "ruby"),
    ("psf", "python 2 0(?: 1)?"),
    ("elastic", "elastic 2 0"),
    ("zlib", "libpng(?: 2 0)?"),
    ("llama", "llama ?[0-9 ]*"),
]

# Creative Commons element codes and their spelt-out names.
COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}

# Sentences of the licence texts themselves and of rights statements.
SENTENCES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mit", "permission notice", "(?:the )?above copyright notice and this permission notice shall be included in all copies"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "endorse", "names? of (?:its|the|any) contributors may be used to endorse or promote products"),
    ("isc", "permission notice", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache", "as is basis", "software distributed under the license is distributed on an as is basis"),
    ("ncsa", "deal with the software", "to deal with the software without restriction"),
    ("x11", "advertising", "shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("boost", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("upl", "condition set forth", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy"),
    ("postgresql", "written agreement", "without fee and without a written agreement is hereby granted"),
    ("mpl", "source code form", "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?"),
    ("mpl", "mozilla", "contents of this file are subject to the mozilla public license(?: version 1 [01])?"),
    ("cddl", "common development", "contents of this file are subject to the terms of the common development and distribution license"),
    ("epl", "eclipse", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v?[12] 0)?"),
    ("gfdl", "this document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("ofl", "font software", "this font software is licensed under the sil open font license(?: version 1 1)?"),
    ("openssl", "openssl toolkit", "software developed by the openssl project for use in the openssl toolkit"),
    ("php", "php software", "this product includes php software freely available from"),
    ("psf", "psf is making", "psf is making python available to licensee on an as is basis"),
    ("elastic", "managed service", "you may not provide the software to third parties as a hosted or managed service"),
    ("busl", "non production", "make non production use of the licensed work"),
    ("ogl", "public sector", "contains public sector information licensed under the open government licen[cs]e"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such"),
    ("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", "neighboring", "waived all copyright and related or neighboring rights"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "free software", "this library is free software you can redistribute it and or modify it"),
    ("zlib", "implied warranty", "this software is provided as is without any express or implied warranty"),
    ("unlicense", "public domain", "free and unencumbered software released into the public domain"),
    ("wtfpl", "public license", "do what the f[a-z]+ you want to public licen[cs]e"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
]

VERSION = "(?: v(?:ersion)?)?(?: v?[0-9]+)(?: [0-9]+){0,2}(?: only| or (?:any )?later(?: version)?)?"
SPDX = "spdx licen[cs]e identifier "
GRANT = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?"


def signatures() -> list[Signature]:
    """All signatures: whole sentences, grants, versions, then bare names."""
    commons = [
        entry for code, name in sorted(COMMONS.items(), key=lambda item: -len(item[0])) for entry in (
            (f"cc-{code}", "cc by", f"cc {code.replace('-', ' ')}"),
            (f"cc-{code}", "creative commons", f"creative commons {name}(?: [a-z]+)?(?: licen[cs]e)?"))
    ]
    named = [*commons, *NAMES, *IDENTIFIERS]
    tagged = [*((label, pattern) for label, _, pattern in [*named, *SHORT_NAMES]), *TAGGED_NAMES, ("cc0", "cc0(?: 1 0)?")]
    return [
        *(Signature(label, keyword, pattern, 1.0) for label, keyword, pattern in SENTENCES),
        *(Signature(label, "spdx", f"{SPDX}(?:{pattern})(?:{VERSION})?", 1.0) for label, pattern in tagged),
        # Further licences of an expression such as "MIT OR ISC".
        *(Signature(label, "spdx", f"(?=(?:{pattern}) )(?<={SPDX}[a-z0-9 ]{{1,60}} (?:and|or) )(?:{pattern})(?:{VERSION})?", 1.0)
          for label, pattern in tagged),
        *(Signature(label, keyword, f"{GRANT}(?:{pattern})(?:{VERSION})?", 1.0) for label, keyword, pattern in [*named, *SHORT_NAMES]),
        *(Signature(label, keyword, f"(?:{pattern}){VERSION}", 0.9) for label, keyword, pattern in named),
        *(Signature(label, keyword, pattern, 0.6) for label, keyword, pattern in named),
        *(Signature(label, keyword, f"licen[cs]e (?:is )?(?:{pattern})(?:{VERSION})?", 0.6) for label, keyword, pattern in SHORT_NAMES),
    ]
