"""License scan: find license texts and notices in documents by patience alignment with templates.

Documents are looked through for runs of three words that a template also has; most have none and are done. Around each
cluster of such runs, text and template are aligned: words that occur once in both are anchors, the longest increasing
subsequence of anchors is kept, and the gaps between them are aligned in turn. The share of the template's words that
are matched is its coverage. Small changes, inserted names and reflowed lines cost little coverage. Where a template's runs start
again, another copy of it begins, which is aligned by itself. Words that tell related licenses apart (versions, "Lesser",
"NonCommercial") must all be there, and none that the template lacks.

A place goes to the template of which most words are matched; of equal ones to the better covered, then the shorter place, then the
first by name. Words are runs of letters and digits with A-Z lower-cased. Null texts hold nothing. Each row is judged by itself.
"""

from __future__ import annotations

from bisect import bisect, bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.words import ALPHANUMERIC, Words, slices

MIN_COVERAGE = 0.8
SEED_WORDS = 3

# Parts of license names by which related licenses differ. Versions do as well.
TELLING_WORDS = "Affero Lesser NC ND NoDerivatives NonCommercial SA ShareAlike"

# Notices and license texts by name, as their publishers word them, without names, years and the numbers of lists.
TEMPLATES = {
    "AGPL-3.0-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for
        more details.""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0-short": "Licensed under CC BY 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0-short": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.""",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-header": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1-header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)
        any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for
        more details.""",
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "MPL-2.0-header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Matched positions of two sequences, increasing in both."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        lo, hi, low, high = gaps.pop()
        while lo < hi and low < high and a[lo] == b[low]:
            matched.append((lo, low))
            lo, low = lo + 1, low + 1
        while lo < hi and low < high and a[hi - 1] == b[high - 1]:
            hi, high = hi - 1, high - 1
            matched.append((hi, high))
        if lo == hi or low == high:
            continue
        anchors = _increasing(_unique_in_both(a, lo, hi, b, low, high))
        if anchors:
            edges = [(lo - 1, low - 1), *anchors, (hi, high)]
            matched += anchors
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


def _unique_in_both(a: list, lo: int, hi: int, b: list, low: int, high: int) -> list[tuple[int, int]]:
    def once(words: list, start: int, end: int) -> dict:
        places: dict = {}
        for i in range(start, end):
            places[words[i]] = -1 if words[i] in places else i
        return places

    there = once(b, low, high)
    return [(i, there[w]) for w, i in once(a, lo, hi).items() if i >= 0 and there.get(w, -1) >= 0]


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that increases in the second position, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


class _Templates:
    def __init__(self, templates: dict[str, str]):
        self.names = sorted(templates)
        words = Words(pa.array([templates[n] for n in self.names], pa.string()), ALPHANUMERIC, lower=True)
        hashes = words.hashes.tolist()
        self.words = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        starts = words.windows(SEED_WORDS)
        text = words.text_of[starts]
        self.seeds: dict[int, dict[int, list[int]]] = {}  # word run -> template -> places in it
        for h, t, j in zip(words.runs(starts, SEED_WORDS).tolist(), text.tolist(), (starts - words.first[text]).tolist()):
            self.seeds.setdefault(h, {}).setdefault(t, []).append(j)
        self.sorted_seeds = np.sort(np.fromiter(self.seeds, np.uint64, len(self.seeds)))
        known = Words(pa.array([TELLING_WORDS, " ".join(map(str, range(1, 100)))]), ALPHANUMERIC, lower=True)
        first = known.first[1]
        self.telling, numbers = set(known.hashes[:first].tolist()), set(known.hashes[first:].tolist())
        self.needed = [{j for j, w in enumerate(template) if w in self.telling or w in numbers} for template in self.words]

    def _stretches(self, length: int, n_words: int, at: list[int], places: list[list[int]]) -> set[tuple[int, int]]:
        """Parts of a text that may hold one copy of a template of ``length`` words, given where the text shares word runs with it."""
        copies, clusters, begins, last = [], [], [], -1
        for i, js in enumerate(places):
            far = i == 0 or at[i] - at[i - 1] > length // 2 + SEED_WORDS
            j = js[0] if far else next((j for j in js if j > last), js[0])
            if far:
                clusters.append(i)
            if far or j <= last:
                copies.append(i)
            begins.append(at[i] - j)
            last = j
        found = set()
        for cuts in (copies, clusters):  # a cluster is also tried as a whole: its runs may stand in another order
            for i, k in zip(cuts, [*cuts[1:], len(at)]):
                lo, hi = at[i] - length, at[k - 1] + SEED_WORDS + length
                if i:
                    lo = max(lo, min(at[i], at[i - 1] + SEED_WORDS))
                if k < len(at):
                    hi = min(hi, max(at[k - 1] + SEED_WORDS, begins[k]))
                found.add((max(0, lo), min(n_words, hi)))
        return found

    def found(self, words: list[int], seeds: list[tuple[int, int]], min_coverage: float) -> list[dict]:
        """Places of templates in one text, given where it shares word runs with them."""
        places = []
        by_template: dict[int, tuple[list[int], list[list[int]]]] = {}
        for at, h in seeds:
            for t, js in self.seeds[h].items():
                ats, all_js = by_template.setdefault(t, ([], []))
                ats.append(at)
                all_js.append(js)
        for t, (at, js) in by_template.items():
            template = self.words[t]
            for lo, hi in self._stretches(len(template), len(words), at, js):
                matched = align(words[lo:hi], template)
                coverage = len(matched) / len(template)
                if coverage < min_coverage or not self.needed[t] <= {j for _, j in matched}:
                    continue
                start, end = lo + matched[0][0], lo + matched[-1][0] + 1
                if sum(w in self.telling for w in words[start:end]) == sum(w in self.telling for w in template):
                    places.append((-len(matched), -coverage, end - start, self.names[t], start))
        taken: list[tuple[int, int, str, float]] = []  # by place; none overlap
        for _, coverage, length, name, start in sorted(places):
            i = bisect(taken, (start,))
            if (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or start + length <= taken[i][0]):
                taken.insert(i, (start, start + length, name, -coverage))
        return [{"license": name, "start": start, "end": end, "coverage": coverage} for start, end, name, coverage in taken]


def find_licenses(spark: SparkSession, documents: DataFrame, templates: dict[str, str] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Per document row: ``doc_id`` and ``licenses``, an array by place of ``license``, ``start``, ``end`` (words, end
    exclusive) and ``coverage``."""
    shared = spark.sparkContext.broadcast(_Templates(templates or TEMPLATES))
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            starts = words.windows(SEED_WORDS)
            runs = words.runs(starts, SEED_WORDS)
            at = np.minimum(np.searchsorted(known.sorted_seeds, runs), len(known.sorted_seeds) - 1)
            hit = np.flatnonzero(known.sorted_seeds[at] == runs)
            text = np.searchsorted(words.first, starts[hit], side="right") - 1
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.unique(text).tolist():
                own = hit[text == i]
                a, b = words.first[i], words.first[i + 1]
                seeds = list(zip((starts[own] - a).tolist(), runs[own].tolist()))
                found[i] = known.found(words.hashes[a:b].tolist(), seeds, min_coverage)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "licenses"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, licenses array<struct<license:string,start:long,end:long,coverage:double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document of a data folder: number, names in text order, and where each stands."""
    found = find_licenses(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_join("licenses.license", ",").alias("names"), "licenses")
