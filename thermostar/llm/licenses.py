"""Find license notices in documents by patience alignment.

A notice is rarely copied to the letter, so each template is aligned with the
stretches of text that hold enough of its words.  Words that occur once in
the template and once in the stretch are anchors; the longest run of anchors
in the same order on both sides is kept, and the gaps between them are
aligned in the same way.  The share of the template's words that find a
partner is its coverage.
"""
from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[0-9a-z]+(?:[.'][0-9a-z]+)*")
MIN_COVERAGE = 0.8
STRETCH = 1.5

#: Words that make another license of the one named beside them, so a notice has them only if its template does.
QUALIFIERS = {"lesser", "affero", "noncommercial", "nc", "sharealike", "sa", "noderivatives", "noderivs", "nd"}

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the
    Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
    This product includes software developed by the organization."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
    from this software without specific prior written permission."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _versioned(name: str, key: str, title: str, version: str) -> list[tuple[str, str, str]]:
    """Short notices of one license version, in the usual ways to write its number."""
    numbers = {version, version.removesuffix(".0")}
    return [(name, f"{key} {sign}{n}", f"Licensed under the {title} {word}{sign}{n}.")
            for n in sorted(numbers) for word, sign in (("version ", ""), ("", ""), ("", "v"))]


def _gnu(name: str, key: str, title: str, short: str, version: str) -> list[tuple[str, str, str]]:
    number = version.removesuffix(".0")
    return [*_versioned(name, key, title, version), *_versioned(name, short.lower(), f"GNU {short}", version),
            (name, f"{short.lower()}v{number}", f"Licensed under the {short}v{number}."),
            (name, f"{key} {number}", f"This work is licensed under the {title}, version {number}."),
            (name, f"{key} {number}", GNU_NOTICE.format(title=title, version=number))]


def _creative_commons(version: str) -> list[tuple[str, str, str]]:
    words = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    scope, found = "International" if version == "4.0" else "Unported", []
    for terms in ([], ["NC"], ["SA"], ["ND"], ["NC", "SA"], ["NC", "ND"]):
        short, long = "-".join(["BY", *terms]), "-".join(["Attribution", *[words[t] for t in terms]])
        found += [(f"CC-{short}-{version}", f"cc {short} {version}", f"Licensed under CC {short} {version}."),
                  (f"CC-{short}-{version}", f"creative {long} {version}",
                   f"This work is licensed under a Creative Commons {long} {version} {scope} License.")]
    return found


#: Published license notices: SPDX identifier, the words that a notice must not lack, and the text.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT-0", "mit no attribution", "Released under the MIT No Attribution License."),
    ("MIT", "", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software."""),
    *_versioned("Apache-2.0", "apache", "Apache License", "2.0"),
    *_versioned("Apache-1.1", "apache", "Apache Software License", "1.1"),
    ("Apache-2.0", "apache 2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *_gnu("GPL-2.0", "gnu general", "GNU General Public License", "GPL", "2.0"),
    *_gnu("GPL-3.0", "gnu general", "GNU General Public License", "GPL", "3.0"),
    *_gnu("LGPL-2.0", "gnu library general", "GNU Library General Public License", "LGPL", "2.0"),
    *_gnu("LGPL-2.1", "gnu lesser", "GNU Lesser General Public License", "LGPL", "2.1"),
    *_gnu("LGPL-3.0", "gnu lesser", "GNU Lesser General Public License", "LGPL", "3.0"),
    *_gnu("AGPL-3.0", "gnu affero", "GNU Affero General Public License", "AGPL", "3.0"),
    ("BSD-2-Clause", "bsd 2 clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "bsd 3 clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "redistributions binary", BSD_NOTICE),
    ("BSD-3-Clause", "redistributions neither endorse", f"{BSD_NOTICE} {BSD_NAMES}"),
    ("BSD-4-Clause", "redistributions advertising endorse", f"{BSD_NOTICE} {BSD_ADVERTISING} {BSD_NAMES}"),
    ("ISC", "isc", "Licensed under the ISC License."),
    ("0BSD", "fee", f"{ISC_GRANT}."),
    ("ISC", "fee provided appear", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    *_versioned("MPL-1.1", "mozilla", "Mozilla Public License", "1.1"),
    *_versioned("MPL-2.0", "mozilla", "Mozilla Public License", "2.0"),
    ("MPL-2.0", "mozilla 2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *_versioned("EPL-1.0", "eclipse", "Eclipse Public License", "1.0"),
    *_versioned("EPL-2.0", "eclipse", "Eclipse Public License", "2.0"),
    ("BSL-1.0", "boost 1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "cc0 1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "waived neighboring", """To the extent possible under law, the author has waived all copyright and related or neighboring rights
        to this work."""),
    *[template for version in ("2.0", "2.5", "3.0", "4.0") for template in _creative_commons(version)],
]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matching places of two word lists, rising on both sides."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = _rising([(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place])
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(found)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence in which the second places rise; the first ones do already."""
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [j]
        last[pile:pile + 1] = [n]
    chain, at = [], last[-1] if last else -1
    while at >= 0:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def scan(text: str | None, templates: list[tuple[str, set[str], list[str]]], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, end) of each notice, with character offsets.

    A stretch begins at a word of the template and is half as long again.
    It is aligned only if enough of its words are in the template at all,
    which any sufficient coverage implies.  After a find, the search goes on
    behind it; of finds that overlap, the one that covers more words stays.
    """
    lowered = (text or "").lower()
    spans = [m.span() for m in WORD.finditer(lowered)]
    words = [lowered[a:b] for a, b in spans]
    present, found = set(words), []
    for name, key, template in templates:
        vocabulary, need = set(template), least * len(template)
        if not key <= present or sum(w in present for w in template) < need:
            continue
        hits = [i for i, w in enumerate(words) if w in vocabulary]
        reach, first = int(STRETCH * len(template)) + 1, 0
        while first < len(hits):
            start = hits[first]
            last = bisect_left(hits, start + reach)
            matches = align(template, words[start:start + reach]) if last - first >= need else []
            begin, end = (start + matches[0][1], start + matches[-1][1]) if matches else (start, start)
            others = QUALIFIERS.intersection(words[begin:end + 1]) - vocabulary
            if len(matches) >= need and key <= {template[i] for i, _ in matches} and not others:
                found.append((len(matches), name, len(matches) / len(template), begin, end))
                first = bisect_left(hits, end + 1)
            else:
                first += 1
    kept: list[tuple[int, int, str, float]] = []
    for _, name, share, begin, end in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
        at = bisect_left(kept, (begin,))
        if (at == 0 or kept[at - 1][1] < begin) and (at == len(kept) or kept[at][0] > end):
            kept.insert(at, (begin, end, name, share))
    return [(name, share, spans[a][0], spans[b][1]) for a, b, name, share in kept]


def notices_in(text: Column, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = MIN_COVERAGE) -> Column:
    """Array of (license, coverage, start, end) for each whole text."""
    parsed = [(name, set(WORD.findall(key.lower())), WORD.findall(body.lower())) for name, key, body in templates]

    def scan_all(texts: pd.Series) -> pd.Series:
        keys = ("license", "coverage", "start", "end")
        return pd.Series([[dict(zip(keys, n, strict=True)) for n in scan(t, parsed, least)] for t in texts], dtype=object)

    return F.pandas_udf(scan_all, "array<struct<license: string, coverage: double, start: int, end: int>>")(text)


def license_notices(docs: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, least: float = MIN_COVERAGE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``notices``, the license notices in its text.

    A notice covers at least the share ``least`` of a template's words, and
    has all those that tell the license and its version from others.  Null
    and empty texts have none.  Offsets count characters of the lower-cased
    text.  Other columns are ignored; repeated rows give repeated results.
    """
    return docs.select(id_col, notices_in(F.col(text_col), templates, least).alias("notices"))
