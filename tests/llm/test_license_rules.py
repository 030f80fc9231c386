"""Licence rules on notices in texts made up for the test."""

from __future__ import annotations

import re
from itertools import product

from timberline.llm import license_rules as lr

MIT = f"""MIT License

Copyright (c) 2020 Somebody

{lr.SENTENCES["mit-grant"][0].replace("merge, ", "merge,{0}")}

{lr.SENTENCES["mit-keep-notice"][0]}
""".replace("{0}", "\n")
BSD = "\n\n".join(f"* {lr.SENTENCES[k][0]}" for k in ("bsd-grant", "bsd-source", "bsd-binary"))


def test_rules(spark):
    cases = [
        (None, []),
        ("", []),
        ("No licence here.", []),
        ("An unfinished line\nReleased under the MIT License.\nMore text", ["MIT"]),
        (MIT, ["MIT"]),
        (lr.SENTENCES["mit-keep-notice"][0] + " " + lr.SENTENCES["mit-grant"][0], []),
        (BSD, ["BSD-2-Clause"]),
        (BSD + "\n\n" + lr.SENTENCES["bsd-names"][0], ["BSD-3-Clause"]),
        ("Licensed under CC BY-NC 4.0. All  RIGHTS reserved!", ["All rights reserved", "CC-BY-NC-4.0"]),
        ("word. " * 60_000 + "# Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("We read that it is licensed under the Apache License, Version 2.0.", []),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)], "doc_id long, text string, _sequence string")
    got = lr.with_licenses(docs)
    assert got.columns == [*docs.columns, "licenses"]
    assert [r["licenses"] for r in got.orderBy("doc_id").collect()] == [c for _, c in cases]
    assert lr.with_licenses(docs.limit(0)).count() == 0


APACHE = """#   Licensed under the Apache License, Version 2.0 (the "License");
#   you may not use this file except in compliance with the License.
#   You may obtain a copy of the License at
#
#       http://www.apache.org/licenses/LICENSE-2.0
#
#   Unless required by applicable law or agreed to in writing, software
#   distributed under the License is distributed on an "AS IS" BASIS,
#   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
GPL_2 = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def test_every_rule_finds_its_own_text_and_file_headers(spark):
    cases = [(" ".join(forms), name) for name, ids in lr.RULES for forms in product(*[lr.SENTENCES[i] for i in ids])]
    cases += [(APACHE, "Apache-2.0"), (GPL_2, "GPL-2.0"), (GPL_2.replace("version 2", "version 3"), "GPL-3.0"), (MPL, "MPL-2.0")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert [r["licenses"] for r in lr.with_licenses(docs).orderBy("doc_id").collect()] == [[name] for _, name in cases]


def test_every_known_sentence_holds_a_hint():
    assert all(re.search(lr.HINT, form) for forms in lr.SENTENCES.values() for form in forms)
    assert all(i in lr.SENTENCES for _, ids in lr.RULES for i in ids)


def test_named_organisations_other_notices_and_spdx_lines(spark):
    names = lr.SENTENCES["bsd-names"][0]
    cases = [
        (BSD + "\n\n" + names.replace("copyright holder", "University of Somewhere, Inc."), ["BSD-3-Clause"]),
        (BSD + "\n\n" + names.replace("copyright holder nor the names of its", "<ORGANIZATION> nor the names of any"), ["BSD-3-Clause"]),
        ("This library is licensed under the MIT license.", ["MIT"]),
        ("The example parser is released under the terms of the Apache License 2.0.", ["Apache-2.0"]),
        ("Distributed under the GNU General Public License v3.", ["GPL-3.0"]),
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)", ["BSD-3-Clause", "GPL-2.0"]),
        ("SPDX-License-Identifier: Unheard-Of-1.0", []),
        ("They said the film is released under the MIT License of old.", []),
    ]
    docs = spark.createDataFrame([(i, t, 5) for i, (t, _) in enumerate(cases)], "doc_id long, text string, licenses int")
    assert [r["licenses"] for r in lr.with_licenses(docs).orderBy("doc_id").collect()] == [c for _, c in cases]
