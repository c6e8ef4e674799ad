"""Personal data, licences and nearest neighbours."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm.licences import HINTS, RULES, SENTENCES, match_rules, scan_licences, sentence_ids
from martforge.llm.neighbours import nearest_neighbours
from martforge.llm.personal import find_personal_data, pattern_spans

# All names and numbers here are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                spans.append((kind, *match.span()))
    return spans


@pytest.mark.parametrize("text", [
    "", "a@b.c", "a@b.c_d@e.f", "x@@b.c a@b", "é a@b.c, 4111 1111 1111 1111 22", "4111-1111-1111-1111.", "1.2.3.4.5.6.7.8",
    "300.1.1.1 010.0.0.255", "+1 (017) 555-7713 x", "+1 555", "a@b.c@d.e", "@b.c", "1" * 3000, "++49 30 555 0199",
])
def test_patterns_match_from_the_left(text):
    assert pattern_spans(text) == plain_spans(text)


def test_random_field_adds_numbers_without_a_strict_form(documents):
    rows = [
        (1, "Please ring (415) 555-0187 soon."), (2, "Her file says 321-54-9876, he said."), (3, "Pay 4929348385146307 now."),
        (4, "In 2022 about 1,300 people saw 4 films. Version 2.0 came."), (5, None), (6, ""), (7, "word " * 250_000 + "555-0147"),
        (8, "Write to ann@mail.example.com or +1 (017) 555-7713"), (None, "x"),
    ]
    found = {row.doc_id: [(x.kind, x.start, x.end) for x in row.spans] for row in find_personal_data(documents(rows)).collect()}
    text = dict(rows)
    named = {doc_id: [(kind, text[doc_id][start:end]) for kind, start, end in spans] for doc_id, spans in found.items()}
    assert named == {
        1: [("phone_number", "(415) 555-0187")], 2: [("national_id", "321-54-9876")], 3: [("account", "4929348385146307")],
        4: [], 5: [], 6: [], 7: [("phone_number", "555-0147")], None: [],
        8: [("email", "ann@mail.example.com"), ("phone", "+1 (017) 555-7713")],
    }


def test_numbers_are_found_whole_wherever_they_stand(documents, monkeypatch):
    """The number and the words around it are made up."""
    monkeypatch.setattr("martforge.llm.wordbytes.GROUP_BYTES", 2_000)
    number = "(415) 555 0187"
    texts = {before: "word " * before + f"ring {number} soon " + "word " * 40 for before in [*range(118, 136), *range(380, 405)]}
    for row in find_personal_data(documents(list(texts.items()))).collect():
        assert [texts[row.doc_id][span.start:span.end] for span in row.spans] == [number]


def test_licence_rules_use_up_their_sentences(documents):
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License");\n you may not use this file except in compliance\n'
        " with the License. You may obtain a copy of the License at\n http://example.org/licence"
    )
    rows = [
        (1, "Text.\n" + apache), (2, "Released under the MIT License."), (3, "Some *** text###\nLicensed under CC BY-NC 4.0."),
        (4, "This work is licensed under the GNU General Public License, version 3."), (5, "A driving licence."), (6, None),
        (7, 'The software is provided "as is".'), (8, "x " * 100_000 + "released under the MIT license"), (None, ""),
    ]
    found = {row.doc_id: (row.licences, row.unused) for row in scan_licences(documents(rows)).collect()}
    assert found == {
        1: (["Apache-2.0"], ["apache-copy"]), 2: (["MIT"], []), 3: (["CC-BY-NC-4.0"], []), 4: (["GPL-3"], []), 5: ([], []),
        6: ([], []), 7: ([], ["as-is"]), 8: (["MIT"], []), None: ([], []),
    }
    assert match_rules(sentence_ids(apache) + [("mit-name", "")])[0] == ["Apache-2.0", "MIT"]


GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by\n"
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the\n"
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice, this list.\n{}"
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
)
MIT_NOTICE = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to the\n"
    "following conditions: The above copyright notice and this permission notice shall be included in all copies.\n"
)
APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with\n'
    "the License. You may obtain a copy of the License at\n\n  http://www.apache.org/licenses/LICENSE-2.0\n\n"
    "Unless required by law, software distributed under the License is distributed on an \"AS IS\" BASIS."
)
STANDARD_NOTICES = [
    (APACHE_NOTICE, "Apache-2.0"),
    (APACHE_NOTICE[:APACHE_NOTICE.index("You may obtain")], "Apache-2.0"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    (MIT_NOTICE + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.', "MIT"),
    (MIT_NOTICE, "MIT"),
    ("Released under the MIT License.", "MIT"),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby\n"
        'granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.', "ISC",
    ),
    (BSD_NOTICE.format("3. No names may be used to endorse or promote products derived from this software.\n"), "BSD-3-Clause"),
    (BSD_NOTICE.format(""), "BSD-2-Clause"),
    (GNU_HEADER.format("General Public License", "3"), "GPL-3-or-later"),
    (GNU_HEADER.format("Affero General Public License", "3"), "AGPL-3-or-later"),
    (GNU_HEADER.format("Lesser General Public License", "2.1"), "LGPL-2.1-or-later"),
    (GNU_HEADER.format("Library General Public License", "2"), "LGPL-2-or-later"),
    ("GNU Affero General Public License, version 3", "AGPL-3"),
    ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("GNU General Public License, version 2", "GPL-2"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy is missing, ask.", "MPL-2.0"),
    ("This work is licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    (GNU_HEADER.format("General Public License", "2").replace("either version 2", "version 2").split(", or (at")[0] + ".", "GPL-2"),
    ("This work is under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("This work is under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("This work is under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Dedicated under CC0 1.0 Universal.", "CC0-1.0"),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications.", "Zlib"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("made available under the terms of the Eclipse Public License v2.0", "EPL-2.0"),
    ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0-or-later"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    (BSD_NOTICE.format("").replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR"), "BSD-2-Clause"),
    (BSD_NOTICE.format("").replace("COPYRIGHT HOLDERS", "REGENTS"), "BSD-2-Clause"),
]


def test_a_denied_licence_is_none():
    assert sentence_ids("This file is not licensed under the Apache License, Version 2.0.") == []


def test_standard_notice_of_every_rule():
    assert [match_rules(sentence_ids(notice)) for notice, _ in STANDARD_NOTICES] == [([name], []) for _, name in STANDARD_NOTICES]
    used = {tuple(name for name, _ in sentence_ids(notice)) for notice, _ in STANDARD_NOTICES}
    assert used == {sequence for sequence, _ in RULES}


@pytest.mark.parametrize("line_break", ["\n", "\n * ", "\r\n# ", "\n// "])
def test_notices_wrapped_at_every_word(documents, line_break):
    rows = [(i, line_break.join(notice.split())) for i, (notice, _) in enumerate(STANDARD_NOTICES)]
    found = {row.doc_id: row.licences for row in scan_licences(documents(rows)).collect()}
    assert found == {i: [name] for i, (_, name) in enumerate(STANDARD_NOTICES)}


def test_every_known_sentence_holds_a_hint():
    assert all(any(hint in sentence for hint in HINTS) for sentence in SENTENCES.values())
    assert all(hint.isalpha() for hint in HINTS)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 60)])
def test_neighbours_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr("martforge.llm.neighbours.QUERY_BLOCK", blocks[0])
    monkeypatch.setattr("martforge.llm.neighbours.VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16)).astype(np.float32)
    vectors[100:180] = vectors[0]  # many copies of one vector
    vectors[200:205] = vectors[10]
    rows = [(i, [float(x) for x in vector], 0.5) for i, vector in enumerate(vectors)]
    rows += [(1000, None, 0.0), (1020, [0.0] * 16, 0.0), (1040, [float("nan")] * 16, 0.0), (1060, [None] + [1.0] * 15, 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")
    found: dict = {}
    for row in nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 400, 20))
    wide = vectors.astype(float)
    for query, ranked in found.items():
        scores = np.einsum("ij,ij->i", np.repeat(wide[query:query + 1], 400, axis=0), wide)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert [ranked[rank][0] for rank in range(1, 11)] == order
        assert [ranked[rank][1] for rank in range(1, 11)] == pytest.approx(scores[order], rel=1e-14)


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [(row["rank"], row.vec_id, row.score) for row in sorted(found, key=lambda row: row["rank"])] == [(1, 1, 1.0), (2, 2, 0.0)]
    assert nearest_neighbours(table.filter("false"), F.col("vec_id") == 0).count() == 0
