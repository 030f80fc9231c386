"""Licence notices in documents: known sentences first, then ordered rules over their identifiers.

A text is parted into sentences, each is reduced to lower-case letters and digits, and known licence
sentences get their identifiers; known sentences are parted in the same way. Sentences that name a project or an
organisation are known by pattern. A licence is reported when the identifiers its rule lists stand next to each
other in the document's sequence; sentences in between that are not known do not matter. SPDX lines name their
licences directly. It all happens within a document's row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import free_names, read_table


def _gnu_notices(license_: str, version: str) -> list[str]:
    short = version if "." in version else f"{version}.0"
    return [
        f"This work is licensed under the GNU {license_}, version {version}.",
        f"This program is licensed under the GNU {license_}, version {version}.",
        f"Licensed under the GNU {license_} v{short}.",
    ]


def _gnu_grants(license_: str, version: str) -> list[str]:
    """The grant at the head of source files, with either punctuation in use."""
    return [
        f"This {work} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {license_} "
        f"as published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) "
        "any later version."
        for work in ("program", "library")
        for colon, comma in (":,", ";;")
    ]


#: Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-name": ["MIT License.", "The MIT License.", "The MIT License (MIT)."],
    "mit-notice": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "This software is released under the MIT License.",
    ],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-keep-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software."
    ],
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
    ],
    "apache-header": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License."
    ],
    "apache-disclaimer": [
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ],
    "gpl-3-notice": _gnu_notices("General Public License", "3"),
    "gpl-free-software": _gnu_grants("General Public License", "3"),
    "gpl-2-notice": _gnu_notices("General Public License", "2"),
    "gpl-2-free-software": [
        *_gnu_grants("General Public License", "2"),
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ],
    "lgpl-2-notice": _gnu_notices("Lesser General Public License", "2.1"),
    "lgpl-2-free-software": _gnu_grants("Lesser General Public License", "2.1"),
    "lgpl-3-notice": _gnu_notices("Lesser General Public License", "3"),
    "lgpl-3-free-software": _gnu_grants("Lesser General Public License", "3"),
    "agpl-3-notice": _gnu_notices("Affero General Public License", "3"),
    "agpl-3-free-software": _gnu_grants("Affero General Public License", "3"),
    "isc-notice": ["Licensed under the ISC License.", "Released under the ISC License."],
    "isc-grant": [
        f"Permission to use, copy, modify, {and_} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        for and_ in ("and/or", "and")
    ],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-notice": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa-notice": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-notice": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved."],
}

#: Licences by the identifiers that prove them, in the order in which they must follow each other.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-disclaimer"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-3.0", ["gpl-free-software"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("GPL-2.0", ["gpl-2-free-software"]),
    ("LGPL-2.1", ["lgpl-2-notice"]),
    ("LGPL-2.1", ["lgpl-2-free-software"]),
    ("LGPL-3.0", ["lgpl-3-notice"]),
    ("LGPL-3.0", ["lgpl-3-free-software"]),
    ("AGPL-3.0", ["agpl-3-notice"]),
    ("AGPL-3.0", ["agpl-3-free-software"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("Unlicense", ["public-domain"]),
    ("All rights reserved", ["reserved"]),
]

#: A licence that another one's rule contains is not reported beside it.
WITHIN = {"BSD-2-Clause": "BSD-3-Clause"}

#: Names of licences in notices, as plain text, by the identifier of the notice.
NAMED = {
    "mit-notice": "mit license",
    "apache-notice": "apache license(?: version)? 2 0",
    "gpl-3-notice": "gnu general public license(?: version| v)? ?3(?: 0)?",
    "gpl-2-notice": "gnu general public license(?: version| v)? ?2(?: 0)?",
    "lgpl-3-notice": "gnu lesser general public license(?: version| v)? ?3(?: 0)?",
    "lgpl-2-notice": "gnu lesser general public license(?: version| v)? ?2 1",
    "agpl-3-notice": "gnu affero general public license(?: version| v)? ?3(?: 0)?",
    "isc-notice": "isc license",
}
#: Plain sentences that hold the name of a project or an organisation, by identifier.
PATTERNS = {
    "bsd-names": "(?:neither|nor) the names? of .+ may be used to endorse or promote products derived from this software without "
    "(?:specific )?(?:prior )?written permission",
} | {
    name: rf"(?:(?:this|the) (?:\w+ ){{1,4}}is )?(?:licensed|released|distributed|available|made available) under (?:the )?(?:terms of the )?{license_}"
    for name, license_ in NAMED.items()
}
#: A line that names a file's licences by their SPDX identifiers, and what such an identifier may end in.
SPDX_LINE = r"SPDX-License-Identifier:([^\r\n]*)"
SPDX_ENDING = r"(?:-only|-or-later|\+)$"

#: Every known sentence holds one of these, so other texts need not be parted.
HINT = r"(?i)licen[sc]e|rights reserved|redistribution|permission|copyright|software"
#: Sentences end at closing punctuation before a blank, and at a line without letters or digits, such as an
#: empty line of a comment.
SENTENCE_END = r"(?<=[.:!?;])[\x20\x09-\x0D]+|\n[^A-Za-z0-9\n]*\n"


def plain(sentence: str) -> str:
    """A sentence as lower-case letters and digits with single blanks."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def parts(sentence: str) -> list[str]:
    """What parting a text leaves of a known sentence, which may hold closing punctuation itself."""
    return [plain(part) for part in re.split(SENTENCE_END, sentence)]


#: Identifiers by plain part: the sentence's own if it stays whole, else one for each part.
PARTS = {parts(form)[0]: name for name, forms in SENTENCES.items() for form in forms if len(parts(form)) == 1}
for _name, _forms in SENTENCES.items():
    for _form in _forms:
        for _part in parts(_form):
            PARTS.setdefault(_part, f"{_name}-{len(PARTS)}")
#: Parts without a hint of their own, such as the number after "v.".
BARE = [part for part in PARTS if not re.search(HINT, part)]


def sequences(ids: list[str]) -> list[str]:
    """The identifier sequences that a rule's sentences can leave, one for each choice of their forms."""
    ways = [sorted({"|".join(PARTS[p] for p in parts(form)) for form in SENTENCES[i]}) for i in ids]
    return [f"|{'|'.join(way)}|" for way in product(*ways)]


def _identifiers(text: Column, end: str) -> Column:
    known = F.create_map(*[F.lit(x) for item in PARTS.items() for x in item])
    bare = "|".join(part.replace(" ", "[^a-z0-9]+") for part in BARE)
    hint = rf"{HINT}|^[^a-z0-9]*(?:{bare})[^a-z0-9]*$" if BARE else HINT
    sentences = F.filter(F.split(text, end), lambda s: s.rlike(hint))

    def identifier(sentence: Column) -> Column:
        by_pattern = F.coalesce(*[F.when(sentence.rlike(f"^{pattern}$"), F.lit(name)) for name, pattern in PATTERNS.items()])
        return F.coalesce(F.element_at(known, sentence), by_pattern)

    plain_ones = F.transform(sentences, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    found = F.transform(plain_ones, identifier)
    return F.filter(found, lambda x: x.isNotNull())


def spdx_licenses(text: Column) -> Column:
    """The licences that a text's SPDX lines name, as far as there are rules for them."""
    lines = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), " ")
    named = F.transform(F.regexp_extract_all(lines, F.lit(r"[A-Za-z][\w.+-]*"), F.lit(0)), lambda x: F.regexp_replace(x, SPDX_ENDING, ""))
    return F.array_intersect(named, F.array(*[F.lit(name) for name in sorted({name for name, _ in RULES})]))


def with_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """Adds the sorted names of the licences whose rules a text meets; an empty array for none and for a null text.

    A column with the name of the new one is replaced.

    The text is read twice, with line breaks as blanks and with each line on its own, because notices are
    wrapped in some texts and follow unfinished lines in others.
    """
    (sequence,) = free_names(docs, "_sequence")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    readings = [_identifiers(whole, SENTENCE_END), F.array(F.lit("-")), _identifiers(whole, SENTENCE_END + r"|\n")]
    joined = F.array_join(F.concat(*readings), "|")
    none = F.array().cast("array<string>")
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(way).alias("ids")) for name, ids in RULES for way in sequences(ids)])
    met = F.transform(F.filter(rules, lambda r: F.contains(F.col(sequence), r["ids"])), lambda r: r["name"])
    for inner, outer in WITHIN.items():
        met = F.when(F.array_contains(met, outer), F.array_remove(met, inner)).otherwise(met)
    return (
        docs.withColumn(sequence, F.when(whole.rlike(HINT), F.concat(F.lit("|"), joined, F.lit("|"))).otherwise(F.lit("|")))
        .withColumn(into, F.when(F.col(sequence) == "|", none).otherwise(F.array_sort(F.array_union(met, spdx_licenses(whole)))))
        .drop(sequence)
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document."""
    return with_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses")
