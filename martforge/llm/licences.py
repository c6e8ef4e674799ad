"""Licence scan by sentence rules.

A text is cut into sentences, and each is reduced to lower-case words. Those that
hold a known licence sentence become its identifier. Then ordered rules
are matched against the sequence of identifiers. The first rule that fits at a
place names the licence and uses up its sentences. So a full licence text counts
once, and not again as the shorter notices that it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known licence sentences as words; # stands for a version number, which becomes part of the identifier, and [a|b] for either wording.
SENTENCES = {
    "apache-grant": "licensed under the apache license version #",
    "apache-condition": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "mit-name": "under the mit license",
    "isc-permission": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "as-is": "the software is provided as is",
    "bsd-condition": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software",
    "bsd-provided": "this software is provided by the [copyright holders|author|authors|regents] [and contributors as|as] is",
    "agpl-name": "gnu affero general public license version #",
    "lgpl-name": "gnu lesser general public license version #",
    "gpl-name": "gnu general public license version #",
    "gpl-grant": "under the terms of the gnu general public license as published by the free software foundation",
    "agpl-grant": "under the terms of the gnu affero general public license as published by the free software foundation",
    "lgpl-grant": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "library-grant": "under the terms of the gnu library general public license as published by the free software foundation",
    "gpl-version": "either version # of the license or at your option any later version",
    "gpl-this-version": "version # of the license",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v #",
    "cc-by-nc-sa": "licensed under cc by nc sa #",
    "cc-by-nc": "licensed under cc by nc #",
    "cc-by-sa": "licensed under cc by sa #",
    "cc-by": "licensed under cc by #",
    "cc-by-nc-sa-name": "creative commons attribution noncommercial sharealike # [international|unported|generic] license",
    "cc-by-nc-name": "creative commons attribution noncommercial # [international|unported|generic] license",
    "cc-by-sa-name": "creative commons attribution sharealike # [international|unported|generic] license",
    "cc-by-name": "creative commons attribution # [international|unported|generic] license",
    "cc0-name": "cc0 # universal",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose including commercial applications",
    "boost-name": "boost software license version #",
    "eclipse-name": "eclipse public license #",
    "spdx-apache": "spdx license identifier apache #",
    "spdx-mit": "spdx license identifier mit",
    "spdx-gpl-later": "spdx license identifier gpl # or later",
    "spdx-gpl": "spdx license identifier gpl #",
    "spdx-bsd-3": "spdx license identifier bsd 3 clause",
    "spdx-bsd-2": "spdx license identifier bsd 2 clause",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

# Sequences of sentences and the licence they make, in the order of their trial; # is the version found.
RULES = [
    (("apache-grant", "apache-condition", "apache-copy", "apache-as-is"), "Apache-#"),
    (("apache-grant", "apache-condition"), "Apache-#"),
    (("apache-grant",), "Apache-#"),
    (("mit-permission", "mit-notice", "as-is"), "MIT"),
    (("mit-permission", "mit-notice"), "MIT"),
    (("mit-name",), "MIT"),
    (("isc-permission", "as-is"), "ISC"),
    (("bsd-condition", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-provided"), "BSD-3-Clause"),
    (("bsd-condition", "bsd-source", "bsd-binary", "bsd-provided"), "BSD-2-Clause"),
    (("agpl-grant", "gpl-version"), "AGPL-#-or-later"),
    (("lgpl-grant", "gpl-version"), "LGPL-#-or-later"),
    (("library-grant", "gpl-version"), "LGPL-#-or-later"),
    (("gpl-grant", "gpl-version"), "GPL-#-or-later"),
    (("gpl-grant", "gpl-this-version"), "GPL-#"),
    (("agpl-name",), "AGPL-#"),
    (("lgpl-name",), "LGPL-#"),
    (("gpl-name",), "GPL-#"),
    (("mpl-terms",), "MPL-#"),
    (("cc-by-nc-sa",), "CC-BY-NC-SA-#"),
    (("cc-by-nc",), "CC-BY-NC-#"),
    (("cc-by-sa",), "CC-BY-SA-#"),
    (("cc-by",), "CC-BY-#"),
    (("cc-by-nc-sa-name",), "CC-BY-NC-SA-#"),
    (("cc-by-nc-name",), "CC-BY-NC-#"),
    (("cc-by-sa-name",), "CC-BY-SA-#"),
    (("cc-by-name",), "CC-BY-#"),
    (("cc0-name",), "CC0-#"),
    (("zlib-permission",), "Zlib"),
    (("boost-name",), "BSL-#"),
    (("eclipse-name",), "EPL-#"),
    (("spdx-apache",), "Apache-#"),
    (("spdx-mit",), "MIT"),
    (("spdx-gpl-later",), "GPL-#-or-later"),
    (("spdx-gpl",), "GPL-#"),
    (("spdx-bsd-3",), "BSD-3-Clause"),
    (("spdx-bsd-2",), "BSD-2-Clause"),
    (("public-domain",), "Unlicense"),
]

# Every known sentence holds one of these. They are single words, which no line break or comment mark can part.
HINTS = ("licens", "permission", "copyright", "redistribution", "provided", "endorse", "unencumbered", "universal")
# The dot in "v. 2.0" ends no sentence, even where a line ends after it, and neither does the colon of a licence tag.
SENTENCE_END = re.compile(r"(?!(?<=\bv)\.[^a-z0-9]+\d)(?<!license-identifier)[.!?;:]+(?=\s|$)")
# What stands before a sentence that says the opposite.
NEGATED = re.compile(r"\b(?:not|never|no longer|isn t|aren t)$")
NOT_WORD = re.compile(r"[^a-z0-9.]+|\.(?!\d)")


def _pattern(name: str, sentence: str) -> str:
    words = re.escape(sentence).replace(r"\#", r"(?:v |version )?v?\d+(?:\.\d+)*").replace("#", r"v?\d+(?:\.\d+)*")
    words = words.replace(r"\[", "(?:").replace(r"\|", "|").replace(r"\]", ")")
    return f"(?P<{name.replace('-', '_')}>{words})"


KNOWN = re.compile(r"(?<![a-z0-9])(?:" + "|".join(_pattern(*known) for known in SENTENCES.items()) + r")(?![a-z0-9])")
VERSION = re.compile(r"\d+(?:\.\d+)*")


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifiers of the licence sentences in ``text``, in their order, each with its version or ''."""
    found = []
    for sentence in SENTENCE_END.split(text.lower()):
        if any(hint in sentence for hint in HINTS):
            words = " ".join(NOT_WORD.sub(" ", sentence).split())
            for match in KNOWN.finditer(words):
                if NEGATED.search(words[:match.start()].rstrip()):
                    continue
                name = match.lastgroup.replace("_", "-")
                version = VERSION.findall(match[0]) if "#" in SENTENCES[name] else None
                found.append((name, version[-1] if version else ""))
    return found


def match_rules(ids: list[tuple[str, str]]) -> tuple[list[str], list[str]]:
    """Licences that the rules find in a sequence, and the identifiers that no rule used."""
    licences, unused, at = [], [], 0
    while at < len(ids):
        for sequence, licence in RULES:
            if tuple(name for name, _ in ids[at:at + len(sequence)]) == sequence:
                versions = [version for _, version in ids[at:at + len(sequence)] if version]
                licences.append(licence.replace("#", versions[0] if versions else ""))
                at += len(sequence)
                break
        else:
            unused.append(ids[at][0])
            at += 1
    return licences, unused


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licences of each row: ``doc_id, licences, sentences, unused``.

    ``licences`` are distinct and in order of appearance, ``sentences`` all identifiers found, and
    ``unused`` those that belong to no rule, which are worth a look. All three are
    empty for texts without licence sentences and for NULL texts.
    """

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                lower = (text or "").lower()
                ids = sentence_ids(lower) if any(hint in lower for hint in HINTS) else []
                licences, unused = match_rules(ids)
                rows.append((list(dict.fromkeys(licences)), [name for name, _ in ids], unused))
            yield pd.DataFrame(rows, columns=["licences", "sentences", "unused"])

    scanned = F.pandas_udf(scan, "licences array<string>, sentences array<string>, unused array<string>")
    return documents.select("doc_id", scanned(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
