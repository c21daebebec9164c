"""Find license notices in texts by patience alignment with templates.

Words that are unique to both a text and a template anchor the alignment.  The longest run
of anchors in the same order is kept, and the gaps between them are aligned the same way,
where more words are unique.  The share of the template's words that align is its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.text_batches import with_text_columns



def _gnu(name: str, version: str) -> list[str]:
    """The usual notices of a license of the GNU family."""
    later = (f"it under the terms of the GNU {name} as published by the Free Software Foundation, either version "
             f"{version} of the License, or (at your option) any later version")
    return [f"licensed under the GNU {name}, version {version}", f"licensed under the GNU {name} v{version}",
            f"under the terms of the GNU {name} version {version}", f"GNU {name} version {version}",
            f"This program is free software: you can redistribute it and/or modify {later}",
            f"This library is free software; you can redistribute it and/or modify {later}",
            f"it under the terms of the GNU {name} version {version} as published by the Free Software Foundation"]


# The wordings by which each license is usually granted.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "under the terms of the Apache License 2.0",
                   "Licensed under Apache 2.0", "Licensed under Apache-2.0", "Apache License Version 2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License",
            "under the terms of the MIT License", "Licensed under MIT", "The MIT License", "MIT licensed",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-2.0": [*_gnu("General Public License", "2"), "Licensed under GPLv2", "SPDX-License-Identifier: GPL-2.0",
                "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                *_gnu("General Public License", "3"), "Licensed under GPLv3", "SPDX-License-Identifier: GPL-3.0",
                "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL-2.1": [*_gnu("Lesser General Public License", "2.1"), "Licensed under LGPLv2.1"],
    "LGPL-3.0": [*_gnu("Lesser General Public License", "3"), "Licensed under LGPLv3"],
    "AGPL-3.0": [*_gnu("Affero General Public License", "3"), "Licensed under AGPLv3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License, version 2.0", "Mozilla Public License 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "ISC": ["Licensed under the ISC License", "Released under the ISC License", "The ISC License",
            "SPDX-License-Identifier: ISC"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "Licensed under the BSD License", "under a BSD-style license",
            "BSD 3-Clause License", "BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
            "SPDX-License-Identifier: BSD-2-Clause"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "all-rights-reserved": ["All rights reserved"],
}


def _templates() -> dict[str, list[str]]:
    """The notices, and the full texts that lie beside this module."""
    found = {name: list(wordings) for name, wordings in NOTICES.items()}
    for file in resources.files("galley.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


TEMPLATES = _templates()
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_VERSION = re.compile(r"v?\d+(?:\.\d+)*")
# In templates of up to so many words, version numbers must align: they tell licenses apart.
_NOTICE_WORDS = 100


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both sequences."""
    pairs, waiting = [], [(0, len(text), 0, len(template))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        wanted = {w: c + i for i, w in enumerate(template[c:d])}
        single = Counter(template[c:d])
        seen = Counter(w for w in text[a:b] if w in wanted)
        anchors = [(i, wanted[text[i]]) for i in range(a, b) if seen.get(text[i]) == 1 and single[text[i]] == 1]
        # Longest increasing subsequence of template positions, by patience sorting.
        tops, piles, back = [], [], {}
        for i, j in anchors:
            pile = bisect_left(tops, j)
            tops[pile:pile + 1] = [j]
            piles[pile:pile + 1] = [(i, j)]
            back[i, j] = piles[pile - 1] if pile else None
        chain, link = [], piles[-1] if piles else None
        while link:
            chain.append(link)
            link = back[link]
        for i, j in chain:
            waiting.append((i + 1, b, j + 1, d))
            pairs.append((i, j))
            b, d = i, j
        if chain:
            waiting.append((a, b, c, d))
    return sorted(pairs)


class _Template:
    """The words of one wording, and how many of them a passage may lack."""

    def __init__(self, license_name: str, wording: str, least_coverage: float):
        self.license, self.words = license_name, _WORD.findall(wording.lower())
        self.counts = Counter(self.words)
        self.distinct = frozenset(self.counts)
        self.may_lack = len(self.words) - math.ceil(least_coverage * len(self.words) - 1e-9)
        self.versions = {i for i, w in enumerate(self.words) if _VERSION.fullmatch(w)} \
            if len(self.words) <= _NOTICE_WORDS else set()

    def passages(self, plain: list[str], places: dict[str, list[int]]) -> Iterator[tuple[int, int, int]]:
        """Passages with enough coverage as (aligned words, first word, last word); they may overlap."""
        size = len(self.words)
        # A passage lacks at most may_lack words, so it has one of any may_lack + 1: look around the rarest.
        anchors = sorted(range(size), key=lambda j: len(places.get(self.words[j], ())))[:self.may_lack + 1]
        step = max(1, self.may_lack // 2)
        for begin in sorted({(i - j) // step * step for j in anchors for i in places.get(self.words[j], ())}):
            around = plain[max(0, begin - size):max(0, begin + 2 * size)]
            if sum(self.counts[w] for w in self.distinct.difference(around)) > self.may_lack:
                continue
            # Narrow windows keep out the words of a neighbouring notice, wide ones allow for added words.
            for slack in (0, self.may_lack + step, size):
                first = max(0, begin - slack)
                pairs = align(plain[first:max(0, begin + size + slack)], self.words)
                if len(pairs) >= size - self.may_lack and pairs[-1][0] - pairs[0][0] < 2 * size \
                        and self.versions <= {j for _, j in pairs}:
                    yield len(pairs), first + pairs[0][0], first + pairs[-1][0]
                    break


class LicenseFinder:
    """Finds passages that cover a template and are no more than twice its length."""

    def __init__(self, templates: Mapping[str, Sequence[str]], least_coverage: float):
        self._templates = [_Template(name, wording, least_coverage)
                           for name, wordings in templates.items() for wording in wordings]
        self._vocabulary = frozenset().union(*(t.distinct for t in self._templates))

    def find(self, text: str) -> list[dict]:
        """Every notice in ``text`` by its start; of passages that overlap, the one with most aligned words."""
        words = [(m.start(), m.end(), m.group()) for m in _WORD.finditer(text.lower())]
        plain = [w for _, _, w in words]
        present = self._vocabulary.intersection(plain)
        likely = [t for t in self._templates if len(t.distinct - present) <= t.may_lack]
        if not likely:
            return []
        places: dict[str, list[int]] = {}
        for i, word in enumerate(plain):
            if word in present:
                places.setdefault(word, []).append(i)
        passages = [(-aligned, -aligned / len(t.words), last - first, first, last, t.license)
                    for t in likely for aligned, first, last in t.passages(plain, places)]
        taken: list[tuple[int, int]] = []
        found = []
        for _, coverage, _, first, last, name in sorted(passages):
            at = bisect_left(taken, (first, last))
            if (at and taken[at - 1][1] >= first) or (at < len(taken) and taken[at][0] <= last):
                continue
            taken.insert(at, (first, last))
            found.append({"license": name, "coverage": -coverage, "start": words[first][0], "end": words[last][1]})
        return sorted(found, key=lambda f: f["start"])


def find_licenses(text: str, templates: Mapping[str, Sequence[str]], least_coverage: float) -> list[dict]:
    """Every license notice in one text."""
    return LicenseFinder(templates, least_coverage).find(text)


def scan_licenses(docs: DataFrame, columns: Sequence[str], text_col: str = "text",
                  templates: Mapping[str, Sequence[str]] | None = None, least_coverage: float = 0.85) -> DataFrame:
    """One row per license notice: ``columns`` with license, coverage, start and end in code points.

    A null or empty text holds no license.  Null ids and repeated rows are scanned like any
    other, an empty table gives no rows, and columns named like the added ones are replaced.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int64()), ("end", pa.int64())]))
    chosen = TEMPLATES if templates is None else templates

    def start():
        finder = LicenseFinder(chosen, least_coverage)
        return lambda texts: [pa.array([finder.find(t) for t in texts], kind)]

    ddl = "found array<struct<license:string,coverage:double,start:bigint,end:bigint>>"
    scanned = with_text_columns(docs, columns, ddl, text_col, start)
    new = {"license", "coverage", "start", "end"}
    return scanned.select(*[c for c in scanned.columns if c not in new | {"found"}], F.inline("found"))
