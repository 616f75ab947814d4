"""Licence notices in documents, recognised by their sentences.

Every sentence is normalised (lower case, words and numbers only) and looked up among known licence
sentences, some of which leave the holder, subject or version open.  The identifiers found, in reading order, are then matched against ordered rules: a full
licence text is a row of several identifiers, a short notice is one.  Earlier rules win, so the longest
texts come first (German, Manabe and Inoue, 2010).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.session import ship_package

# Names under which short notices refer to a licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL v2", "GPL 2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL v3", "GPL 3.0"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
# Further SPDX identifiers, known in "SPDX-License-Identifier" lines only.
SPDX_ONLY = ["0BSD", "Artistic-2.0", "CC-BY-3.0", "CC-BY-SA-3.0", "CDDL-1.0", "EUPL-1.2", "MIT-0", "MPL-1.1", "OFL-1.1", "PSF-2.0", "WTFPL"]
_SUBJECTS = ["", "This work is ", "This file is ", "This document is ", "This project is ", "This software is ", "This program is "]
_VERBS = ["licensed under", "released under", "distributed under", "available under", "published under"]
_ARTICLES = [" ", " the ", " a ", " the terms of the "]

# Sentences of full licence texts and headers, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                 'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
                 'to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "gpl-terms-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                   "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-terms-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
                  "and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                   'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
                   "and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the "
                   "Software is furnished to do so, all subject to the following:",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Identifiers that follow each other in a full text or header, and the licence they stand for, longest first.
TEXT_RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-header"]),
    ("GPL-2.0-or-later", ["gpl-terms-2"]),
    ("GPL-3.0-or-later", ["gpl-terms-3"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense-domain"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
]
_GNU = [f"{name}-{use}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for use in ("only", "or-later")]
LICENCES = sorted({*NAMES, *SPDX_ONLY, *_GNU, *(licence for licence, _ in TEXT_RULES)})
RULES = TEXT_RULES + [(licence, [f"notice-{licence}"]) for licence in LICENCES]

_PIECE = re.compile(r"(?:[^\n.!?;:]++|[.!?;:](?!\s|$))++")
_WORD = re.compile(r"[^\W_]+")
_ANCHOR = re.compile(r"\b(?:is\s+free\s+software|(?:licensed|released|distributed|available|published)\s+under|licen[cs]ed)\b", re.I)
_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[\w+])?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
_SPDX_PART = re.compile(r"(?:\b(with)\s+\(*)?([A-Za-z0-9](?:[\w.+-]*[\w+])?)", re.I)
_STOP = re.compile(r"[.!?;:]\s|\n\s*\n")
# What a further condition of a licence speaks of.
_CONDITION = re.compile(r"\b(?:endorse|promote|advertising|acknowledge?ment|prior\s+written)\b", re.I)
UNKNOWN = "unknown"


def normalised(sentence: str) -> tuple[str, ...]:
    """The lower-cased words and numbers of a sentence."""
    return tuple(_WORD.findall(sentence.lower()))


def known_sentences() -> dict[tuple[str, ...], str]:
    """Identifier of every known sentence by its normalised words."""
    known = {normalised(text): name for name, text in SENTENCES.items()}
    for licence, names in NAMES.items():
        for name in names:
            for subject in _SUBJECTS:
                for verb in _VERBS:
                    for article in _ARTICLES:
                        known[normalised(subject + verb + article + name)] = f"notice-{licence}"
            known[normalised(f"License: {name}")] = known[normalised(f"Licence: {name}")] = f"notice-{licence}"
    return known


def spdx_parts(match: re.Match[str]) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of each licence in a matched SPDX expression; exceptions after WITH are passed over."""
    names = {licence.lower(): licence for licence in LICENCES}
    parts = []
    for m in _SPDX_PART.finditer(match.string, *match.span(1)):
        name = m[2].lower()
        if m[1] or name in ("and", "or"):
            continue
        name = name[:-1] + "-or-later" if name.endswith("+") else name
        licence = names.get(name) or names.get(f"{name}-only")
        parts.append((match.start() if not parts else m.start(2), m.end(2), f"notice-{licence}" if licence else UNKNOWN))
    return parts


def _sentence_patterns() -> list[tuple[re.Pattern[str], str | None]]:
    """Normalised sentences with a variable holder, subject or version; None where the groups name the licence."""
    names = "|".join(sorted({" ".join(normalised(n)) for found in NAMES.values() for n in found}, key=len, reverse=True))
    endorse = "be used to endorse or promote products derived from this software without (?:specific )?prior written permission"
    version = r"version (\d(?: \d)?)"
    return [(re.compile(pattern), name) for pattern, name in [
        (rf"neither the names? of (?:\S+ ){{1,25}}?may {endorse}", "bsd-names"),
        (rf"the names? of (?:\S+ ){{1,25}}?may not {endorse}", "bsd-names"),
        (r"(?:\S+ ){1,8}?is free software you can redistribute it and or modify it under the terms of the gnu "
         rf"(?:(?P<kind>lesser|library|affero) )?general public license(?: {version})? as published by the free software foundation"
         rf"(?: (?:either )?{version} of the license)?(?P<later> or at your option any later version)?", None),
        (rf"(?:\S+ ){{1,8}}?(?:is|are) (?P<name>{names}) licen[cs]ed", None),
        (rf"(?:(?:\S+ ){{1,8}}?(?:is|are) )?(?:made )?(?:{'|'.join(_VERBS)}) (?:the |a )?(?:terms of the )?(?P<name>{names})(?: licen[cs]e)?"
         r"(?P<later> or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)?(?: which (?:is available|accompanies) .*)?"
         r"(?: see (?:the )?(?:file )?(?:license|licence|copying)(?: (?:md|txt|rst))?(?: file)?(?: for (?:more )?(?:details|information))?)?", None),
    ]]


def _named(match: re.Match[str]) -> str:
    """Identifier of the licence that the groups of a matched notice name."""
    groups = match.groupdict()
    if "name" in groups:
        licence = next(licence for licence, names in NAMES.items() if groups["name"] in {" ".join(normalised(n)) for n in names})
        return "notice-" + (licence.replace("-only", "-or-later") if groups.get("later") else licence)
    version = (match[3] or match[2] or "").replace(" ", ".")
    kind = {"lesser": "LGPL", "library": "LGPL", "affero": "AGPL"}.get(groups["kind"], "GPL")
    licence = f"{kind}-{version if '.' in version else version + '.0'}-{'or-later' if groups['later'] else 'only'}"
    return f"notice-{licence}" if licence in LICENCES else UNKNOWN


class LicenceScanner:
    """Finds licences in single texts; built once per task."""

    def __init__(self):
        self.known = known_sentences()
        self.longest: dict[str, int] = {}
        for words in self.known:
            self.longest[words[0]] = max(self.longest.get(words[0], 0), len(words))
        self.longest |= {"neither": 60, "the": max(60, self.longest.get("the", 0))}
        self.patterns = _sentence_patterns()

    def identified(self, words: tuple[str, ...], text: str, start: int) -> str | None:
        """Identifier of a sentence with these normalised words that begins at ``start``."""
        if words in self.known:
            return self.known[words]
        if words[-1:] == ("permission",):
            joined = " ".join(words)
            return next((name for pattern, name in self.patterns if name and pattern.fullmatch(joined)), None)
        anchor = _ANCHOR.search(text, start, start + 200)
        if not anchor or _STOP.search(text, start, anchor.start()):
            return None
        joined = " ".join(words)
        return next((_named(m) for pattern, name in self.patterns if not name and (m := pattern.fullmatch(joined))), None)

    def sentences(self, text: str) -> list[tuple[int, int, str | None]]:
        """(start, end, identifier) of the known sentences in reading order, and None where others lie between.

        A sentence may be wrapped over several lines: pieces between line and sentence ends are joined for as
        long as a known sentence could go on, and the longest known one counts.  Pieces without two letters in
        a row (list numbers, comment signs) are passed over.
        """
        pieces = [(m.start(), m.end()) for m in _PIECE.finditer(text)]
        found: list[tuple[int, int, str | None]] = []
        i = 0
        while i < len(pieces):
            start, end = pieces[i]
            first = _WORD.search(text, start, end)
            if first and (spdx := _SPDX.match(text, first.start())):
                found += spdx_parts(spdx)
                while i < len(pieces) and pieces[i][0] < spdx.end():
                    i += 1
                continue
            most = self.longest.get(first[0].lower(), 0) if first else 0
            if first and _ANCHOR.search(text, start, end):
                most = max(most, 80)
            words: tuple[str, ...] = ()
            best, j = None, i
            while j < len(pieces) and len(words) < most:
                words += normalised(text[pieces[j][0]:pieces[j][1]])
                j += 1
                if name := self.identified(words, text, first.start()):
                    best = (first.start(), pieces[j - 1][1], name), j
            if best:
                found.append(best[0])
                i = best[1]
                continue
            if first and len(first[0]) > 1 and found and found[-1][2]:
                found.append((start, end, None))
            i += 1
        return found

    def licences(self, text: str) -> list[tuple[str, int, int]]:
        """(licence, start, end) in reading order; every known sentence is used by one rule at most.

        Known sentences that no rule takes, and a text that goes on with a condition no rule knows, are UNKNOWN.
        """
        found = self.sentences(text)
        names = [name for _, _, name in found]
        out, i = [], 0
        while i < len(found):
            match = next(((licence, len(rule)) for licence, rule in RULES if names[i:i + len(rule)] == rule), None)
            size = match[1] if match else 1
            end = found[i + size - 1][1]
            if match:
                more = match[0].startswith("BSD") and size > 1 and _CONDITION.search(text, end, end + 300)
                out.append((UNKNOWN if more else match[0], found[i][0], end))
            elif names[i]:
                out.append((UNKNOWN, found[i][0], end))
            i += size
        return out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, notices): one row per document, from the whole text.

    ``notices`` lists every licence found with its place in characters (license, start, length), in reading
    order, with incomplete or altered texts as "unknown"; ``licenses`` holds the distinct names of the others, sorted.  Null and empty texts, and texts without a known
    notice, give two empty lists; repeated rows are reported each time.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        notice = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        for whole in batches:
            for batch, texts in slices(whole, "text"):
                found = [[{"license": name, "start": a, "length": b - a} for name, a, b in scanner.licences(text)]
                         for text in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, notice)], names=["doc_id", "notices"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, notices array<struct<license string, start long, length long>>").select(
        "doc_id", F.array_sort(F.array_remove(F.array_distinct("notices.license"), UNKNOWN)).alias("licenses"), "notices")
