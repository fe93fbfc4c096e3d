"""Signatures of licences over lower-case words: short names, SPDX identifiers and sentences of licence texts.

Every other ASCII sign than a letter or digit has become a space, so
"GPL-2.0+" reads "gpl 2 0" here.  Each entry has a keyword that begins a word
in all texts its signature matches.
"""

from __future__ import annotations

_LATER = r"(?: only| or later| or any later version)?"


def _versions(name: str, keyword: str, before: str, versions: list[str]) -> list[tuple[str, str, str]]:
    """A signature for each version of a licence, with the version in its label."""
    return [(f"{name}-{version}", keyword, before + version.replace(".", " ")) for version in versions]


# Names clear enough to stand alone: label, keyword, signature.
SHORT_NAMES = [
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl ?v?(?:ersion )?3(?: 0)?{_LATER}"),
    ("agpl-1.0", "agpl", rf"agpl 1 0{_LATER}"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)?{_LATER}"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl ?v?(?:ersion )?2 1{_LATER}"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl ?v?(?:ersion )?2(?: 0)?{_LATER}"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?{_LATER}"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?{_LATER}"),
    ("gpl-1.0", "gpl", rf"(?:gnu )?gpl ?v?(?:ersion )?1(?: 0)?{_LATER}"),
    ("gpl", "gpl", r"gpl"),
    ("lgpl-2.0", "library general", r"gnu library general public license(?:(?: version| v)? ?2(?: 0)?)?"),
    ("gfdl", "gfdl", rf"gfdl(?: ?v?1 [1-3])?{_LATER}"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?:(?: version| v)? ?1 [1-3])?"),
    ("apache-2.0", "apache", r"apache (?:public )?licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("apache-2.0", "asl", r"asl ?v?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?(?: no copyleft exception)?"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("epl-2.0", "epl", r"epl ?v?2(?: 0)?"),
    ("epl-1.0", "epl", r"epl ?v?1(?: 0)?"),
    ("eupl", "eupl", r"eupl(?: ?v?1 [0-2])?"),
    ("eupl", "european union public", r"european union public licen[cs]e(?:(?: version| v)? ?1 [0-2])?"),
    ("cddl", "cddl", r"cddl(?: ?v?1 [01])?"),
    ("cddl", "common development", r"common development and distribution license(?:(?: version| v)? ?1 [01])?"),
    ("cpl-1.0", "common public", r"common public license(?:(?: version| v)? ?1 0)?"),
    ("cpal-1.0", "common public", r"common public attribution license(?:(?: version| v)? ?1 0)?"),
    ("cecill", "cecill", r"cecill(?: [12] [01]| b| c)?"),
    ("ofl-1.1", "ofl", r"ofl ?v?1 1(?: no)?(?: rfn)?"),
    ("ofl-1.1", "sil open", r"sil open font license(?:(?: version| v)? ?1 1)?"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: license)?"),
    ("bsd-2-clause", "freebsd license", r"freebsd license"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause(?: license)?|(?:original|(?:4|four) clause) bsd license"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"zero clause bsd(?: license)?"),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("busl-1.1", "business source", r"business source license(?:(?: version| v)? ?1 1)?"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v?1(?: 0)?)?"),
    ("sspl-1.0", "server side public", r"server side public license(?:(?: version| v)? ?1(?: 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: version| v)? ?2(?: 0)?|elastic 2 0"),
    ("ms-pl", "microsoft public", r"microsoft public license(?: ms pl)?"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license(?: ms rl)?"),
    *_versions("afl", "academic free", r"academic free license(?: version| v)? ?", ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("afl", "academic free", r"academic free license"),
    *_versions("osl", "open software", r"open software license(?: version| v)? ?", ["1.0", "1.1", "2.0", "2.1", "3.0"]),
    ("osl", "open software", r"open software license"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("psf-2.0", "python software", r"python software foundation license(?:(?: version| v)? ?2(?: 0)?)?"),
    ("postgresql", "postgresql licen", r"postgresql licen[cs]e"),
    *_versions("php", "php license", r"php license(?: version| v)? ?", ["3.0", "3.01"]),
    ("php", "php license", r"php license"),
    ("openssl", "openssl license", r"openssl license"),
    ("vim", "vim license", r"vim license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("x11", "x11 license", r"x11 license"),
    ("zlib", "zlib libpng", r"zlib libpng license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?:(?: version| v)? ?1(?: 0)?)?"),
    ("mulanpsl-2.0", "mulan", r"mulan ?psl(?:(?: v| )?2(?: 0)?)?|mulan permissive software license(?: v2)?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?: ?v?1 0)?"),
    ("odbl-1.0", "open database", r"open database license(?:(?: version| v)? ?1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?:(?: version| v)? ?1 0)?"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and licen[cs]e"),
    ("cc0", "creative commons", r"creative commons (?:zero|cc0)(?: v?1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    *[(label, "creativecommons org", f"creativecommons org {path}(?: [1-4] [05])?") for label, path in [
        ("cc-by-nc-sa", "licenses by nc sa"), ("cc-by-nc-nd", "licenses by nc nd"), ("cc-by-nc", "licenses by nc"),
        ("cc-by-sa", "licenses by sa"), ("cc-by-nd", "licenses by nd"), ("cc-by", "licenses by"),
        ("cc0", "publicdomain zero")]],
]

# The end of an identifier that another one follows, as in "Apache-2.0 OR MIT".
_OTHER = r"(?:[1-3] [01]|only|later|clause|isc|zlib|unlicense|mit) "
_UNDER = r"(?:licen[cs]ed|released|distributed|published|available) under "
_SPDX = r"spdx licen[cs]e identifier "

# Names that are also everyday words or products, with what must come before them: label, keyword, signature, confidence.
NAMES_IN_CONTEXT = [
    ("mit-0", "identifier mit", rf"{_SPDX}mit 0", 1.0),
    ("mit", "identifier mit", rf"{_SPDX}mit", 1.0),
    ("mit", "under mit", rf"{_UNDER}mit", 0.9),
    ("mit", "under the mit", rf"{_UNDER}the mit", 0.9),
    ("mit", "terms of the mit", rf"{_UNDER}(?:the )?terms of the mit", 0.9),
    ("mit", "license mit", r"license mit", 0.6),
    ("mit", "or mit", rf"{_OTHER}or mit", 0.7),
    ("mit", "and mit", rf"{_OTHER}and mit", 0.7),
    ("apache-2.0", "apache 2", rf"{_SPDX}apache 2 0", 1.0),
    ("apache-2.0", "apache 2", rf"{_UNDER}(?:the )?(?:terms of (?:the )?)?apache 2(?: 0)?", 0.9),
    ("apache-2.0", "apache 2", r"license apache 2(?: 0)?", 0.8),
    ("apache-2.0", "apache 2", rf"(?:{_OTHER}(?:or |and )|mit )apache 2 0", 0.7),
    ("apache-1.1", "apache 1", rf"{_SPDX}apache 1 1", 1.0),
    ("bsd", "bsd", rf"{_UNDER}(?:the )?(?:terms of (?:the )?)?bsd", 0.9),
    ("isc", "isc", rf"(?:{_SPDX}|{_UNDER}(?:the )?|{_OTHER}(?:or|and) )isc", 0.9),
    ("zlib", "zlib", rf"(?:{_SPDX}|{_UNDER}(?:the )?|{_OTHER}(?:or|and) )zlib", 0.9),
    ("artistic-1.0", "identifier artistic", rf"{_SPDX}artistic 1 0(?: perl| cl8)?", 1.0),
    *[(*rule, 1.0) for rule in _versions("python", "identifier python", f"{_SPDX}python ", ["2.0", "2.0.1"])],
    ("psf-2.0", "identifier psf", rf"{_SPDX}psf 2 0", 1.0),
    ("postgresql", "identifier postgresql", rf"{_SPDX}postgresql", 1.0),
    ("ruby", "identifier ruby", rf"{_SPDX}ruby", 1.0),
    ("curl", "identifier curl", rf"{_SPDX}curl", 1.0),
    ("openssl", "identifier openssl", rf"{_SPDX}openssl", 1.0),
    *[(*rule, 1.0) for rule in _versions("php", "identifier php", f"{_SPDX}php ", ["3.0", "3.01"])],
    ("vim", "identifier vim", rf"{_SPDX}vim", 1.0),
    ("x11", "identifier x11", rf"{_SPDX}x11", 1.0),
    ("ncsa", "identifier ncsa", rf"{_SPDX}ncsa", 1.0),
    ("w3c", "identifier w3c", rf"{_SPDX}w3c", 1.0),
    ("hpnd", "identifier hpnd", rf"{_SPDX}hpnd", 1.0),
    ("ms-pl", "identifier ms", rf"{_SPDX}ms pl", 1.0),
    ("ms-rl", "identifier ms", rf"{_SPDX}ms rl", 1.0),
    *[(*rule, 1.0) for rule in _versions("afl", "identifier afl", f"{_SPDX}afl ", ["1.1", "1.2", "2.0", "2.1", "3.0"])],
    *[(*rule, 1.0) for rule in _versions("osl", "identifier osl", f"{_SPDX}osl ", ["1.0", "1.1", "2.0", "2.1", "3.0"])],
    ("upl-1.0", "identifier upl", rf"{_SPDX}upl 1 0", 1.0),
    ("unicode", "identifier unicode", rf"{_SPDX}unicode (?:dfs 201[56]|3 0|tou)", 1.0),
    ("blueoak-1.0.0", "identifier blueoak", rf"{_SPDX}blueoak 1 0 0", 1.0),
    ("cpl-1.0", "identifier cpl", rf"{_SPDX}cpl 1 0", 1.0),
    ("pddl-1.0", "identifier pddl", rf"{_SPDX}pddl 1 0", 1.0),
    ("odc-by-1.0", "identifier odc", rf"{_SPDX}odc by 1 0", 1.0),
]

# Sentences of licence texts and of the notices that licences ask for: label, keyword, signature.
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this", r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("boost-1.0", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files"),
    ("postgresql", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("isc", "permission to use", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "permission to use", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd", "use of this source code", r"use of this source code is governed by a bsd style license"),
    ("mit", "use of this source code", r"use of this source code is governed by an mit style license"),
    ("apache-2.0", "you may not use this file", r"you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache-2.0", "www apache org licenses", r"www apache org licenses license 2 0"),
    ("apache-2.0", "each contributor hereby", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "licensed to the apache", r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    ("gpl", "free software you can", r"(?:program|file|software) is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-2.0", "free software you can", r"(?:program|file|software) is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2(?: of the license)?"),
    ("gpl-3.0", "free software you can", r"(?:program|file|software) is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3(?: of the license)?"),
    ("lgpl", "free software you can", r"(?:library|program) is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation"),
    ("lgpl-2.1", "free software you can", r"(?:library|program) is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1(?: of the license)?"),
    ("lgpl-3.0", "free software you can", r"(?:library|program) is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3(?: of the license)?"),
    ("agpl-3.0", "free software you can", r"program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation (?:either )?version 3(?: of the license)?"),
    ("gpl-2.0", "the licenses for most software", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "the gnu general public license is", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "the gnu affero general public license is", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3.0", "this version of the gnu lesser", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("gfdl", "permission is granted to copy", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "this source code form", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla org mpl", r"mozilla org mpl 2 0"),
    ("mpl-1.1", "the contents of this file", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("cddl", "the contents of this file", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("epl-2.0", "this program and the accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? ?2(?: 0)?"),
    ("epl-1.0", "this program and the accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? ?1(?: 0)?"),
    ("zlib", "this software is provided", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("boost-1.0", "distributed under the boost", r"distributed under the boost software license version 1 0"),
    ("unlicense", "this is free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "do what the fuck", r"do what the fuck you want to(?: public license)?"),
    ("beerware", "the beer ware", r"the beer ware license(?: revision 42)?"),
    ("artistic-2.0", "everyone is permitted to copy", r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms under which a given free software package"),
    ("psf-2.0", "this license agreement is between", r"this license agreement is between the python software foundation"),
    ("ncsa", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("openssl", "this product includes software", r"this product includes software developed by the openssl project"),
    ("php", "this product includes php", r"this product includes php software"),
    ("cc0", "the person who associated", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc-by", "this work is licensed under", r"this work is licensed under (?:a|the) creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: public)? license"),
    ("cc-by-sa", "this work is licensed under", r"this work is licensed under (?:a|the) creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)? license"),
    ("cc-by-nc", "this work is licensed under", r"this work is licensed under (?:a|the) creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: public)? license"),
    ("cc-by-nc-sa", "this work is licensed under", r"this work is licensed under (?:a|the) creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)? license"),
    ("odbl-1.0", "opendatacommons org", r"opendatacommons org licenses odbl(?: 1 0)?"),
    ("proprietary", "copying of this file", r"unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
    ("proprietary", "proprietary and confidential", r"proprietary and confidential"),
]
