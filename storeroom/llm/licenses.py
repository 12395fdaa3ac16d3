"""License notices and texts: winnowed fingerprints pick candidates, banded alignment measures them.

Long templates are aligned passage by passage, so that words put in or left out
do not shift the rest.  Words that tell licenses and versions apart must match.
"""

from __future__ import annotations

import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm.anchors import RollingHash, window_groups

GRAM = 12  # bytes of a fingerprint
WINNOW = 20  # any shared stretch this long shares a fingerprint
BAND = 8  # words by which an alignment may drift from its diagonal
PASSAGE = 50  # words of a long template aligned at a time
PASSAGE_KEYS = 3  # fingerprints that a passage must share before it is aligned
PASSAGE_GAP = 100  # words that may lie between two passages of one text
TITLE = 9  # words at the start of a full text that hold its name and version
_TAG_BITS = 22
_WORD = re.compile(r"\w+")
# Words that a notice must have, and those that must also follow the word before them, as any number must.
_NAMES = frozenset(
    "affero agpl apache artistic boost bsd bsl cc cddl clause common commons creative eclipse epl eupl gfdl gnu gpl isc lgpl mit mozilla mpl"
    " software unlicense wtfpl zlib".split()
)
_VARIANTS = frozenset("affero attribution by documentation free general lesser library nc nd noderivatives noncommercial sa sharealike".split())

FULL_TEXTS = (
    "Apache-2.0 Artistic-1.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0"
    " MIT MPL-1.1 MPL-2.0 Unlicense Zlib"
).split()


def _notices() -> dict[str, str]:
    """Notices that differ only in the license's name, variant and version."""
    out = {}
    gnu = [("GPL", "General", "program", "1 2 3"), ("LGPL", "Library General", "library", "2"), ("LGPL", "Lesser General", "library", "2.1 3"), ("AGPL", "Affero General", "program", "3")]
    for short, kind, work, versions in gnu:
        for version in versions.split():
            name = f"{short}-{version if '.' in version else version + '.0'}"
            out.setdefault(name, f"This work is licensed under the GNU {kind} Public License, version {version}")
            out[f"{name} (v)"] = f"Licensed under the GNU {kind} Public License v{version}"
            out[f"{name} (notice)"] = (
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
                f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
            )
            out[f"{name} (only)"] = (
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
                f" as published by the Free Software Foundation, version {version}"
            )
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for variant in "BY BY-SA BY-NC BY-ND BY-NC-SA BY-NC-ND".split():
        for version in "1.0 2.0 2.5 3.0 4.0".split():
            name, long = f"CC-{variant}-{version}", "-".join(parts[p] for p in variant.split("-"))
            out[name] = f"Licensed under CC {variant} {version}"
            out[f"{name} (notice)"] = f"This work is licensed under a Creative Commons {long} {version}"
            out[f"{name} (link)"] = f"creativecommons.org/licenses/{variant.lower()}/{version}"
    known = [*FULL_TEXTS, "AGPL-3.0", "Apache-1.1", "CDDL-1.0", "CDDL-1.1", "EPL-1.0", "EPL-2.0", "EUPL-1.1", "EUPL-1.2", *(n for n in out if n.startswith("CC-") and "(" not in n)]
    return out | {f"{name} (SPDX)": f"SPDX-License-Identifier: {name}" for name in known}


# Notices and openings of common licenses, as published; brackets tell one license's templates apart.
TEMPLATES = _notices() | {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD (text)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met",
    "GPL (text)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1",
    "AGPL-3.0 (title)": "GNU Affero General Public License Version 3, 19 November 2007",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0 (link)": "creativecommons.org/publicdomain/zero/1.0",
    "CDDL": "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "EPL-2.0 (v)": "made available under the terms of the Eclipse Public License v2.0",
    "EUPL-1.1": "Licensed under the EUPL, Version 1.1",
    "EUPL-1.2": "Licensed under the EUPL, Version 1.2",
    "ISC": "Released under the ISC License",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0 (version)": "Licensed under the Mozilla Public License, Version 2.0",
}
TEMPLATES |= {
    f"{name} (full text)": re.sub(r"^\W+|\W+\Z", "", pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()) for name in FULL_TEXTS
}


def _words(text: str) -> list[re.Match]:
    return list(_WORD.finditer(text))


def _fingerprints(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of a lower-case text and their byte positions."""
    if len(data) < WINNOW:
        return np.array([], dtype=np.uint64), np.array([], dtype=np.int64)
    anchors, places, _, _ = window_groups(RollingHash(np.frombuffer(data, dtype=np.uint8)), WINNOW, GRAM)
    return anchors, places


def _required(words: list[str]) -> dict[int, bool]:
    """Numbers of the words that must match, and whether right after the word before."""
    joined = {i: i > 0 and (word in _VARIANTS or any(c.isdigit() for c in word)) for i, word in enumerate(words)}
    return {i: after for i, after in joined.items() if after or words[i] in _NAMES}


class TemplateIndex:
    """Inverted index from fingerprint to (passage, word number at it); short templates are one passage."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        self.sizes: list[int] = []
        self.passages: list[tuple[int, int, list[str], dict[int, bool]]] = []  # template, place in it, words, required
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for number, text in enumerate(templates.values()):
            words = " ".join(_WORD.findall(text)).lower().split(" ")
            self.sizes.append(len(words))
            parts = max(1, len(words) // PASSAGE)
            edges = [len(words) * i // parts for i in range(parts + 1)]
            for place, (start, stop) in enumerate(zip(edges, edges[1:])):
                own = words[start:stop]
                required = _required(own if parts == 1 else own[:TITLE] if place == 0 else [])
                data = " ".join(own).encode()
                for key, at in zip(*_fingerprints(data)):
                    self.postings.setdefault(int(key), []).append((len(self.passages), data[: int(at) + 1].count(b" ")))
                self.passages.append((number, place, own, required))
        self.long = {number for number, place, _, _ in self.passages if place}
        self.marked = np.zeros(1 << _TAG_BITS, dtype=bool)
        self.marked[[key >> 64 - _TAG_BITS for key in self.postings]] = True

    def search(self, text: str, least_coverage: float) -> list[tuple[str, int, int, float]]:
        """(license, start, stop, coverage) of every notice, in code points."""
        joined = " ".join(_WORD.findall(text)).lower()  # split first: lower-casing İ adds a sign that would end a word
        plain = joined.encode()
        keys, places = _fingerprints(plain)
        some = np.flatnonzero(self.marked[keys >> np.uint64(64 - _TAG_BITS)])
        hits = [(int(places[i]), int(keys[i]), p) for i in some for p in self.postings.get(int(keys[i]), ())]
        shared: dict[int, set[int]] = {}
        for _, key, (passage, _) in hits:
            shared.setdefault(passage, set()).add(key)
        hits = [(place, p) for place, _, p in hits if self.passages[p[0]][0] not in self.long or len(shared[p[0]]) >= PASSAGE_KEYS]
        if not hits:
            return []
        words = _words(text)
        lower = joined.split(" ")
        counted, at, number = {}, 0, 0
        for place in sorted({place for place, _ in hits}):
            number += plain.count(b" ", at, place + 1)
            counted[place], at = number, place + 1
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        starts = Counter((passage, counted[place] - offset) for place, (passage, offset) in hits)
        near: Counter = Counter()
        for (passage, start), count in starts.items():
            near[passage, start // BAND] += count
        whole: dict[int, int] = {}  # where a passage was last found word for word
        for passage, start in starts:
            template, _, own, required = self.passages[passage]
            if template in self.long:
                if sum(near[passage, start // BAND + side] for side in (-1, 0, 1)) < PASSAGE_KEYS:
                    continue
                if passage in whole and abs(start - whole[passage]) <= BAND:
                    continue
            if start >= 0 and lower[start : start + len(own)] == own:
                whole[passage] = start
                matched, first, last = len(own), start, start + len(own) - 1
            else:
                matched, first, last = align(own, lower, start, required)
            least = 0.5 if template in self.long else least_coverage  # edits may be dense in one passage
            if matched and matched >= least * len(own) and matched > best.get((passage, last), (0, 0, 0))[0]:
                best[passage, last] = matched, first, last
        notices = [
            (matched, matched / self.sizes[template], first, last, template)
            for template, matched, first, last in self._joined(best)
            if matched >= least_coverage * self.sizes[template]
        ]
        found, taken = [], np.zeros(len(words), dtype=bool)
        for _, coverage, first, last, template in sorted(notices, key=lambda n: (-n[0], -n[1], n[2])):
            if not taken[first : last + 1].any():  # the fullest notice wins a stretch
                taken[first : last + 1] = True
                found.append((self.names[template], words[first].start(), words[last].end(), coverage))
        return sorted(found, key=lambda f: f[1])

    def _joined(self, best: dict[tuple[int, int], tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """(template, matched, first, last), with the passages of long templates put together in order."""
        aligned = []
        taken: dict[int, set[int]] = {}
        for (passage, _), (matched, first, last) in sorted(best.items(), key=lambda b: (-b[1][0], b[1][1])):
            template, place, _, _ = self.passages[passage]
            if template not in self.long:
                yield template, matched, first, last
            elif (first + last) // 2 not in taken.setdefault(template, set()):  # of passages that resemble each other, the fullest
                taken[template].update(range(first, last + 1))
                aligned.append((first, last, matched, template, place))
        chains: dict[int, list[int]] = {}  # template: last place, matched, first, last
        for first, last, matched, template, place in sorted(aligned):
            chain = chains.get(template)
            if chain and place > chain[0] and first - chain[3] <= PASSAGE_GAP + (place - chain[0]) * 2 * PASSAGE:
                chains[template] = [place, chain[1] + matched, chain[2], max(last, chain[3])]
                continue
            if chain:
                yield template, *chain[1:]
            chains[template] = [place, matched, first, last]
        for template, chain in chains.items():
            yield template, *chain[1:]


def align(template: list[str], text: list[str], start: int, required: dict[int, bool] | None = None) -> tuple[int, int, int]:
    """Most template words matched in order by ``text`` near the diagonal from ``start``.

    Returns the number matched and the first and last text word matched.  Of
    equal alignments, the one with the shortest span.  None are matched if one
    of the ``required`` words is not, or not right after the word before it
    where its value is true.
    """
    required = required or {}
    band = min(BAND, len(template) // 2)  # never as far as the next copy of the same notice
    none = (0, 0, -1, -1)  # matched, minus the span, first, last
    heavy = len(template) + 1  # a required word counts more than all others
    row = {}
    for i, word in enumerate(template):
        following = {}
        left = none
        weight = 1 + heavy * (i in required)
        for j in range(start + i - band, start + i + band + 1):
            best = max(left, row.get(j, none))
            if 0 <= j < len(text) and text[j] == word:
                count, _, first, before = row.get(j - 1, none)
                if not required.get(i) or before == j - 1:
                    first = first if count else j
                    best = max(best, (count + weight, first - j, first, j))
            following[j] = left = best
        row = following
    count, _, first, last = max(row.values())
    found, count = divmod(count, heavy)
    return (count, first, last) if found == len(required) else (0, -1, -1)


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, start, stop, coverage): every notice found, one row each.

    Offsets count code points, the stop is exclusive; coverage is the share of
    the template's words found in order.  Case and signs don't matter.
    Templates need at least 20 letters.  Null and empty texts have no notices;
    repeated rows give repeated results.
    """
    index = TemplateIndex(templates or TEMPLATES)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *f) for i, text in enumerate(batch["text"]) if text for f in index.search(text, least_coverage)]
            if rows:
                at, names, starts, stops, coverage = zip(*rows)
                ids = batch["doc_id"].iloc[list(at)].to_numpy()
                yield pd.DataFrame({"doc_id": ids, "license": names, "start": starts, "stop": stops, "coverage": coverage})

    # Ids travel as text, as pandas would turn a column with nulls into floats.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, license string, start int, stop int, coverage double"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
