"""Signature rules for licence notices.

A line of LICENSES is ``label | keyword | pattern``: the licence, a word that
every notice of it holds, and a regular expression for its name.  Patterns see
lower-case words with single blanks between them ("cc by nc 4 0").  Each name
is sought in the FORMS below, most telling form first.  TEXTS has lines of the
same kind for sentences of the licences themselves, which often stand without
a name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

LICENSES = r"""
afl-3.0 | academic | academic free license(?: v(?:ersion)?)?(?: 3(?: 0)?)?
agpl-1.0 | affero | affero general public license(?: v(?:ersion)?)? ?1(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?: v(?:ersion)?)?(?: ?3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl(?: ?v?3(?: 0)?)?
apache-1.1 | apache | apache (?:software )?license(?: v(?:ersion)?)? ?1 [01]
apache-2.0 | apache | apache (?:software |public )?license(?: v(?:ersion)?)? ?2(?: 0)?
apache-2.0 | apache | apache 2(?: 0)?(?: license)?
apache | apache | apache (?:software |public )?licen[sc]e
apsl-2.0 | apple | apple public source license(?: 2(?: 0)?)?
artistic-2.0 | artistic | artistic license(?: v(?:ersion)?)? ?2(?: 0)?
artistic-1.0 | artistic | (?:perl )?artistic license(?: 1(?: 0)?)?
bsd-2-clause | clause | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd 2 clause)(?: license)?
bsd-3-clause | clause | (?:bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?
bsd-4-clause | clause | (?:bsd 4 clause|4 clause bsd|four clause bsd)(?: license)?
bsd-2-clause | simplified | simplified bsd license
bsd-3-clause | bsd | (?:new|modified|revised) bsd license
bsd-4-clause | bsd | (?:original|old) bsd license
bsd | bsd | bsd(?: style)? licen[sc]e
bsl-1.0 | boost | boost software license(?: (?:version )?1(?: 0)?)?
busl-1.1 | business | business source license(?: 1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: v?1 0)?(?: universal)?
cc-by-nc-nd | noncommercial | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | noncommercial | creative commons attribution non ?commercial share ?alike
cc-by-nc | noncommercial | creative commons attribution non ?commercial
cc-by-nc-nd | commercial | creative commons attribution non commercial no deriv(?:ative)?s?
cc-by-nc-sa | commercial | creative commons attribution non commercial share ?alike
cc-by-nc | commercial | creative commons attribution non commercial
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | commons | creative commons attribution share ?alike
cc-by | commons | creative commons attribution
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by-4.0 | cc | cc by 4 0
creative-commons | commons | creative commons licen[sc]e
cddl-1.0 | cddl | cddl(?: 1 [01])?
cddl-1.0 | distribution | common development and distribution license(?: 1 [01])?
cecill-2.1 | cecill | cecill(?: [bc])?(?: (?:v(?:ersion)? ?)?2 1)?(?: license)?
cpal-1.0 | attribution | common public attribution license(?: 1(?: 0)?)?
cpl-1.0 | common | common public license(?: 1(?: 0)?)?
ecl-2.0 | educational | educational community license(?: 2(?: 0)?)?
epl-1.0 | eclipse | eclipse public license(?: v(?:ersion)?)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public license(?: v(?:ersion)?)?(?: ?2(?: 0)?)?
eupl-1.2 | eupl | eupl(?: v?1 [012])?
eupl-1.2 | european | european union public licen[sc]e(?: v?1 [012])?
gfdl-1.3 | documentation | (?:gnu )?free documentation license(?: (?:v(?:ersion)? ?)?1 [123])?
gfdl-1.3 | gfdl | gfdl(?: 1 [123])?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: v(?:ersion)?)? ?2(?: 1)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: v(?:ersion)?)?(?: ?3(?: 0)?)?
lgpl-2.0 | library | (?:gnu )?library general public license(?: v(?:ersion)?)?(?: ?2(?: 0)?)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v?2(?: 1)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl(?: ?v?3(?: 0)?)?
gpl-1.0 | general | (?:gnu )?general public license(?: v(?:ersion)?)? ?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public license(?: v(?:ersion)?)? ?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license(?: v(?:ersion)?)? ?3(?: 0)?
gpl | general | (?:gnu )?general public licen[sc]e
gpl-2.0 | gpl | (?:gnu )?gpl ?v?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?v?3(?: 0)?
gpl | gpl | gnu gpl
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
hpnd | historical | historical permission notice and disclaimer
ipl-1.0 | ibm | ibm public license(?: 1 0)?
isc | isc | isc(?: style)? licen[sc]e
llama | llama | llama(?: [234](?: [0-9])?)? community license(?: agreement)?
lppl-1.3c | latex | latex project public license(?: 1 3[ac]?)?
mit | mit | (?:the )?mit(?: x11| expat| style)? licen[sc]e
mit | expat | expat license
mit-0 | attribution | mit no attribution(?: license)?
mpl-1.1 | mozilla | mozilla public license(?: v(?:ersion)?)? ?1 1
mpl-2.0 | mozilla | mozilla public license(?: v(?:ersion)?)?(?: ?2(?: 0)?)?
mpl-2.0 | mpl | mpl ?v?2(?: 0)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license
odbl-1.0 | database | open (?:data commons )?(?:open )?database license(?: 1 0)?
odc-by-1.0 | commons | open data commons attribution license
ofl-1.1 | font | (?:sil )?open font license(?: 1 [01])?
osl-3.0 | open | open software license(?: v?3(?: 0)?)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: [a-z])?(?: license)?
openssl | openssl | openssl license
php-3.01 | php | php license(?: (?:version )?3 01)?
postgresql | postgresql | postgresql licen[sc]e
psf-2.0 | python | python(?: software foundation)? license(?: 2)?
qpl-1.0 | public | q public license(?: 1 0)?
sspl-1.0 | server | server side public license(?: 1)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive license(?: 1 0)?
w3c | w3c | w3c(?: software)?(?: notice and)? license
wtfpl | wtfpl | wtfpl
x11 | x11 | x11 license
zlib | zlib | zlib(?: libpng)? license
zpl-2.1 | zope | zope public license(?: 2 [01])?
public-domain | domain | (?:released into|dedicated to|placed in|is in) the public domain
proprietary | proprietary | proprietary and confidential
proprietary | permission | (?:may not be|no part may be) (?:reproduced|copied|distributed)(?: \w+){0,12} without (?:prior )?(?:written )?permission
reserved | rights | (?:all|some) rights (?:are )?reserved
copyright | copyright | copyright(?: c)? (?:19|20)\d\d
"""

TEXTS = r"""
ncsa | obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: \w+){0,3} to deal with the software
mit-0 | furnished | permit persons to whom the software is furnished to do so the software is provided as is
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy
mit | substantial | the above copyright notice and this permission notice(?: \w+){0,6} shall be included in all copies or substantial portions of the software
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
0bsd | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
postgresql | agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd | documentation | permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and)?(?: without fee)? is hereby granted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse | neither the names? of(?: \w+){1,20} may be used to endorse or promote products derived from this software
bsd-2-clause | materials | disclaimer in the documentation and or other materials provided with the distribution this software is provided by
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
apache-1.1 | developed | this product includes software developed by the apache software foundation
apache-2.0 | writing | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent)
agpl-3.0 | cooperation | specifically designed to ensure cooperation with the community in the case of network server software
agpl-3.0 | published | affero general public license as published by the free software foundation(?: either)? version 3
lgpl-3.0 | published | lesser general public license as published by the free software foundation(?: either)? version 3
lgpl-2.1 | published | lesser general public license as published by the free software foundation(?: either)? version 2
lgpl-2.0 | published | library general public license as published by the free software foundation(?: either)? version 2
gpl-3.0 | published | general public license as published by the free software foundation(?: either)? version 3
gpl-2.0 | published | general public license as published by the free software foundation(?: either)? version 2
lgpl-2.1 | freedom | we are referring to freedom of use not price
gpl | freedom | licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change
gpl | redistribute | is free software you can redistribute it and or modify it under the terms of the gnu general public license
mpl-2.0 | mpl | if a copy of the mpl was not distributed with this file
mpl-2.0 | secondary | incompatible with secondary licenses
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | altered | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
ofl-1.1 | font | neither the font software nor any of its individual components
artistic-2.0 | establishes | this license establishes the terms under which a given free software package may be copied
wtfpl | fuck | you just do what the fuck you want to
"""
_TEXT_STRENGTH = 0.9

#: Forms of a notice with their strength, strongest first; {} stands for the licence's pattern.
FORMS = [
    (1.0, r"(?:licensed|released|distributed|published|available|shared|offered|provided)(?: \w+){0,3} under"
          r" (?:the |a |an )?(?:terms (?:and conditions )?of (?:the |a )?)?(?:{})"),
    (0.9, r"(?:spdx license identifier|license|licence) (?:{})"),
    (0.7, r"(?:{})"),
]


@dataclass(frozen=True)
class Rule:
    priority: int  # lower wins
    label: str
    keyword: str
    strength: float
    pattern: re.Pattern


def build_rules(licenses: str = LICENSES, texts: str = TEXTS) -> list[Rule]:
    """All rules in priority order: sentences of licences, then names by form and by line."""
    rules: list[Rule] = []
    for lines, strength, form in [(texts, _TEXT_STRENGTH, "{}"), *((licenses, *form) for form in FORMS)]:
        for line in lines.strip().splitlines():
            label, keyword, pattern = (part.strip() for part in line.split("|", 2))
            rules.append(Rule(len(rules), label, keyword, strength,
                              re.compile(r"(?<= )" + form.replace("{}", pattern) + r"(?= )")))
    return rules
