"""Recognises the licence notices in texts.

A licence rule is an ordered list of sentences. A text is brought to a plain form, in
which only words and the breaks between lines and sentences are left. There the known
licence sentences are found: each begins and ends at a break and may have others inside,
so it doesn't matter where lines wrap or whether they carry comment marks. The numbers
of the found ones, in the order of the text, are then matched against the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.llm.tables import read_table

#: Licence notices by SPDX identifier, or by a plain name where SPDX has none: the public wordings, split into sentences.
NOTICES = {
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0"],
        ["This project is licensed under the Apache License, Version 2.0"],
        ["Apache License Version 2.0, January 2004"],
        [
            'Licensed under the Apache License, Version 2.0 (the "License")',
            "you may not use this file except in compliance with the License",
        ],
    ],
    "MIT": [
        ["Released under the MIT License"],
        ["Licensed under the MIT License"],
        [
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        ],
        ["This project is licensed under the MIT License"],
    ],
    "MPL-1.1": [[f"The contents of this file are subject to the Mozilla Public License Version 1.1{rest}"] for rest in ("", ' (the "License")')],
    "MPL-2.0": [["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"], ["Mozilla Public License Version 2.0"]],
    "EPL-1.0": [
        [f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0{rest}"]
        for rest in ("", " which accompanies this distribution, and is available at")
    ]
    + [["Eclipse Public License - v 1.0"]],
    "EPL-2.0": [
        [f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version}{rest}"]
        for version in ("2.0", "v. 2.0", "v2.0")
        for rest in ("", " which is available at", " which is available at https://www.eclipse.org/legal/epl-2.0")
    ]
    + [["Eclipse Public License - v 2.0"]],
    "CDDL-1.0": [
        [f"The contents of this file are subject to the terms of the Common Development and Distribution License{rest}"] for rest in ("", ' (the "License")')
    ],
    "ISC": [
        [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"]
        for both in ("and/or", "and")
    ],
    "0BSD": [["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"]],
    "Unlicense": [["This is free and unencumbered software released into the public domain"]],
    "CC0-1.0": [
        ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"],
        ["CC0 1.0 Universal"],
        ["Licensed under CC0 1.0"],
    ],
    "BSL-1.0": [["Distributed under the Boost Software License, Version 1.0"], ["Boost Software License - Version 1.0 - August 17th, 2003"]],
    "Zlib": [
        [
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
            "The origin of this software must not be misrepresented",
        ]
    ],
    "Artistic-2.0": [["The Artistic License 2.0"]],
    "OFL-1.1": [["This Font Software is licensed under the SIL Open Font License, Version 1.1"]],
    "WTFPL": [["DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"]],
    "BSD-2-Clause": [
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
        ]
    ],
    "BSD-3-Clause": [
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        ]
    ],
    "all rights reserved": [["All rights reserved"]],
}

GNU_LICENCES = {
    "GPL": ("GNU General Public License", {"1": "1.0", "2": "2.0", "3": "3.0"}),
    "LGPL": ("GNU Lesser General Public License", {"2.1": "2.1", "3": "3.0"}),
    "LGPL-2.0": ("GNU Library General Public License", {"2": "2.0"}),
    "AGPL": ("GNU Affero General Public License", {"3": "3.0"}),
}
GNU_TITLES = {
    "GPL-1.0": "Version 1, February 1989",
    "GPL-2.0": "Version 2, June 1991",
    "GPL-3.0": "Version 3, 29 June 2007",
    "LGPL-2.0": "Version 2, June 1991",
    "LGPL-2.1": "Version 2.1, February 1999",
    "LGPL-3.0": "Version 3, 29 June 2007",
    "AGPL-3.0": "Version 3, 19 November 2007",
}


def _gnu_notices() -> dict[str, list[list[str]]]:
    """The notices of the GNU licences, for one version only and for later ones too."""
    notices = {}
    for family, (name, versions) in GNU_LICENCES.items():
        for version, number in versions.items():
            licence = f"{family.split('-')[0]}-{number}"
            terms = f"you can redistribute it and/or modify it under the terms of the {name}"
            fsf = "as published by the Free Software Foundation"
            only = [
                f"{terms} {fsf}, version {version} of the License",
                f"{terms} {fsf}, version {version}",
                f"{terms} version {version} {fsf}",
                f"{terms}, version {version}",
                *(f"{start} under the {name}, version {version}" for start in ("Licensed", "This work is licensed", "This project is licensed")),
            ]
            later = [f"{terms} {fsf}, either version {version} of the License, or (at your option) any later version"]
            later += [f"{s}{tail}" for s in only for tail in (", or (at your option) any later version", " or any later version", " or later")]
            notices[f"{licence}-only"] = [[s] for s in [*only, f"{name} {GNU_TITLES[licence]}"]]
            notices[f"{licence}-or-later"] = [[s] for s in later]
    return notices


def _creative_commons_notices() -> dict[str, list[list[str]]]:
    """The notices of the Creative Commons licences with attribution, by short and by full name."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    notices = {}
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(words[t] for t in terms.split("-"))
        for version, kind in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            full = f"licensed under a Creative Commons {name} {version} {kind} License"
            short = [f"{start} under CC {terms} {version}" for start in ("Licensed", "This work is licensed")]
            short.append(f"Creative Commons {name} {version} {kind} Public License")
            notices[f"CC-{terms}-{version}"] = [[s] for s in [*short, f"This work is {full}", f"This work is {full.replace(' a ', ' the ', 1)}"]]
    return notices


NOTICES |= _gnu_notices() | _creative_commons_notices()

# An SPDX tag's identifiers; WITH names an exception to the licence before it.
IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
TAG = rf"(?i:SPDX-License-Identifier):[ \t(]*({IDENTIFIER}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{IDENTIFIER})*+)"
EXCEPTION = rf"[ \t)]+WITH[ \t(]+{IDENTIFIER}"
#: Identifiers that SPDX has replaced, in small letters.
REPLACED = {
    f"{licence.lower()}{mark}": f"{licence}-{scope}" for licence in GNU_TITLES for mark, scope in (("", "only"), ("+", "or-later"))
}

# A line break inside a sentence: none of .!?:; before it, a small letter after it.
WRAPPED = r"(?<![.!?:;\s])[ \t]*\r?\n[ \t]*(?=[a-z])"
# A sentence ends at one of .!?:; before a space, and at a line's end. List numbers ("2. ") go with the break.
SENTENCE_END = r"[.!?;:]+(?:\s+|$)(?:(?:\d{1,2}[.)]|[*-])\s+)?|[\r\n]+"
NOT_PLAIN = r"[^a-z0-9]+"
#: Where plain sentences name the copyright holder, any name may stand: the words before, the name, and the words after.
HOLDERS = [
    ("neither the name of", "the copyright holder", "nor the names of"),
    ("this software is provided by", "the copyright holders and contributors", "as is and any"),
]
# Stands for every break in the plain form of a text; one in the text itself, as between table cells, is a break too.
BREAK = "|"


def plain(sentence: str) -> str:
    """A sentence as small letters and digits with single spaces."""
    return re.sub(NOT_PLAIN, " ", sentence.lower()).strip()


def _known() -> tuple[dict[str, int], list[tuple[str, str]]]:
    """The number of every known sentence, and the rules as (licence, its numbers in order as text)."""
    numbers: dict[str, int] = {}
    rules = []
    for licence, notices in NOTICES.items():
        for notice in notices:
            rules.append((licence, " ".join(["", *(str(numbers.setdefault(plain(s), len(numbers))) for s in notice), ""])))
    return numbers, rules


def _finder(sentences: Iterable[str]) -> str:
    """A pattern that finds plain sentences from break to break, with any breaks inside; of two that fit, the longer."""
    patterns = []
    for sentence in sorted(sentences, key=len, reverse=True):
        for before, name, after in HOLDERS:
            sentence = sentence.replace(f"{before} {name} {after}", f"{before} NAME {after}")
        patterns.append(sentence.replace(" ", "[ |]+").replace("NAME", "[a-z0-9 |]{1,200}?"))
    return r"\| ?(?:" + "|".join(patterns) + r")(?= ?\|)"


def _usual_holders(sentence: Column) -> Column:
    """A found sentence as the rules have it."""
    for before, name, after in HOLDERS:
        sentence = F.regexp_replace(sentence, f"^{before} .*? {after} ", f"{before} {name} {after} ")
    return sentence


def licence_notices(docs: DataFrame) -> DataFrame:
    """The licences that each text names: doc_id, licences, notices and n_sentences.

    ``licences`` has the identifiers without repeats: those of the rules in their order, then
    any others that SPDX tags name. ``notices`` has the known licence sentences in plain form, in
    the order of the text, then the tags. Both are empty for texts without a notice, and for null
    and empty texts. There is one row for each row of ``docs``.
    """
    numbers, rules = _known()
    known = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
    sentences = F.split(F.regexp_replace(F.col("text"), WRAPPED, BREAK), SENTENCE_END)
    forms = F.transform(sentences, lambda s: F.regexp_replace(F.lower(s), r"[^a-z0-9|]+", " "))
    tags = F.coalesce(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)), F.array().cast("array<string>")).alias("tags")
    found = docs.select("doc_id", tags, F.coalesce(F.filter(forms, lambda s: s.rlike("[a-z0-9]")), F.array().cast("array<string>")).alias("sentences"))
    matches = F.regexp_extract_all(F.concat(F.lit(BREAK), F.array_join("sentences", BREAK), F.lit(BREAK)), F.lit(_finder(numbers)), F.lit(0))
    found = found.select(
        "doc_id",
        "tags",
        F.size("sentences").alias("n_sentences"),
        F.transform(matches, lambda s: F.trim(F.regexp_replace(s, NOT_PLAIN, " "))).alias("notices"),
    )
    order = F.concat(F.lit(" "), F.array_join(F.transform("notices", lambda s: known[_usual_holders(s)].cast("string")), " "), F.lit(" "))
    named = F.array_compact(F.array(*(F.when(F.contains("order", F.lit(numbers)), F.lit(licence)) for licence, numbers in rules)))
    spelling = F.create_map(*(F.lit(x) for pair in ({licence.lower(): licence for licence in NOTICES} | REPLACED).items() for x in pair))
    identifiers = F.flatten(F.transform("tags", lambda t: F.split(F.regexp_replace(t, EXCEPTION, ""), r"[ \t)]+(?:AND|OR)[ \t(]+")))
    identifiers = F.filter(identifiers, lambda i: ~F.upper(i).isin("NONE", "NOASSERTION"))
    tagged = F.transform(identifiers, lambda i: F.coalesce(F.try_element_at(spelling, F.lower(i)), i))
    lines = F.transform("tags", lambda t: F.concat(F.lit("spdx license identifier "), F.trim(F.regexp_replace(F.lower(t), NOT_PLAIN, " "))))
    return found.withColumn("order", order).select(
        "doc_id", F.array_distinct(F.concat(named, tagged)).alias("licences"), F.concat("notices", lines).alias("notices"), "n_sentences"
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licence_notices(read_table(spark, source_dir, "documents"))
