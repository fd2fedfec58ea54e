"""Licence notices in texts, by the Dice coefficient of their word bigrams with known wordings.

Lines, paragraphs and whole texts are each compared with the templates of
like size. Two texts of a and b bigrams share min(a, b) at most, so their Dice
coefficient reaches s only if neither has more than (2 - s) / s times the
bigrams of the other.

A notice may also stand inside a longer line or run over blank lines. So
passages are compared too: stretches of words, across all borders, that begin
and end with bigrams of a template.

Wordings of one family differ in a version or a word such as "Lesser", which
hardly changes the coefficient. So those words must agree too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.llm.text import slices

#: Names of licences by SPDX identifier. Each gives the wordings "Licensed under ..." and "Released under ...".
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
}
#: Creative Commons variants and their names; each exists in these versions.
CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

#: The notice that stands at the head of a program's files, for the licences of the GNU project.
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU_VERSIONS = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission."""

#: Longer wordings by SPDX identifier.
NOTICES = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD-2-Clause": [BSD_TERMS],
    "BSD-3-Clause": [f"{BSD_TERMS} {BSD_NAMES}"],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "LicenseRef-reserved": ["All rights reserved."],
}


def wordings() -> dict[str, list[str]]:
    """Licences by SPDX identifier, with the wordings by which they are declared."""
    known = {name: [f"{verb} under {title}." for title in titles for verb in ("Licensed", "Released")] for name, titles in NAMES.items()}
    for variant, title in CC_VARIANTS.items():
        for version, area in CC_VERSIONS.items():
            full = f"This work is licensed under a Creative Commons {title} {version} {area} License."
            known[f"CC-{variant}-{version}"] = [f"Licensed under CC {variant} {version}.", full]
    for name, (title, version) in GNU_VERSIONS.items():
        known[name].append(GNU_NOTICE.format(name=title, version=version))
    for name, texts in NOTICES.items():
        known.setdefault(name, []).extend(texts)
    return known


TEMPLATES = wordings()

#: Words that tell licences of one family apart: a text has just those of its wording, if the wording has any.
TELLING = frozenset(
    "0 1 2 3 4 5 v1 v2 v3 v4 affero lesser library by sa nd nc attribution sharealike noderivatives noderivs noncommercial "
    "share alike derivatives derivs commercial non no".split()
)
#: A short wording with one of these words, or after one, doesn't declare the licence.
DENIALS = frozenset(["not", "never", "isn", "wasn", "aren", "neither", "nor"])
#: Words of a short wording at most, and how far before it a denial counts.
SHORT, DENIAL_REACH = 20, 3

WORD = re.compile(r"[^\W_]+")
KINDS = "array<struct<license:string,unit:string,first_line:bigint,n_lines:bigint,dice:double>>"


def normalised(text: str) -> list[str]:
    """The text's words in lower case, without signs."""
    return WORD.findall(text.lower())


class Templates:
    """Templates by size and by bigram."""

    def __init__(self, templates: dict[str, list[str]], least_dice: float = 0.8):
        known = []
        for name, wordings in templates.items():
            for wording in wordings:
                words = normalised(wording)
                known.append((len(words) - 1, name, Counter(zip(words, words[1:]))))
        known.sort(key=lambda t: t[:2])
        self.sizes = [size for size, _, _ in known]
        self.bigrams = [bigrams for _, _, bigrams in known]
        self.names = [name for _, name, _ in known]
        words = [{word for bigram in bigrams for word in bigram} for _, _, bigrams in known]
        self.telling = [TELLING & w for w in words]
        self.denials = [DENIALS & w for w in words]
        self.least = least_dice
        self.ratio = (2 - least_dice) / least_dice * (1 + 1e-9)  # sizes just at the bound count
        self.holders: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for i, (_, _, bigrams) in enumerate(known):
            for bigram, n in bigrams.items():
                self.holders[bigram].append((i, n))
        self.smallest, self.largest = self.sizes[0] / self.ratio, self.sizes[-1] * self.ratio

    def declares(self, i: int, words: list[str], before: Sequence[str] = ()) -> bool:
        """Whether words near to a wording mean its licence: neither another one of its family nor a denial."""
        if self.telling[i] and TELLING.intersection(words) != self.telling[i]:
            return False
        return self.sizes[i] >= SHORT or DENIALS.intersection(words) | DENIALS.intersection(before) <= self.denials[i]

    def best(self, words: list[str]) -> tuple[str, float] | None:
        """The licence whose wording is nearest to the words, if near enough, and the Dice coefficient."""
        size = len(words) - 1
        if not self.smallest <= size <= self.largest:
            return None
        low, high = bisect_left(self.sizes, size / self.ratio), bisect_right(self.sizes, size * self.ratio)
        shared: Counter[int] = Counter()
        for bigram, n in Counter(zip(words, words[1:])).items():
            for i, m in self.holders.get(bigram, ()):
                if low <= i < high:
                    shared[i] += min(n, m)
        near = [(2 * n / (size + self.sizes[i]), -i) for i, n in shared.items()]
        dice, i = max(((d, i) for d, i in near if d >= self.least and self.declares(-i, words)), default=(0.0, 0))
        return (self.names[-i], dice) if dice else None

    def passages(self, words: list[str]) -> list[tuple[int, int, str, float]]:
        """First and last word, licence and Dice coefficient of the passages near enough to a wording.

        A passage shorter than the wording counts as long as it, or the words
        that tell two licences apart could be left out. Of passages that
        overlap, the one that shares most bigrams with its wording stays.
        """
        places: dict[int, list[int]] = defaultdict(list)
        pairs = list(zip(words, words[1:]))
        for at, pair in enumerate(pairs):
            if pair in self.holders:
                for i, _ in self.holders[pair]:
                    places[i].append(at)
        near = []
        for i, hits in places.items():
            size = self.sizes[i]
            need, reach = ceil(self.least * size - 1e-9), size * self.ratio
            for k in range(len(hits) - need + 1):
                first = hits[k]
                if hits[k + need - 1] - first >= reach:
                    continue
                left, shared, best = dict(self.bigrams[i]), 0, (0.0, 0, 0)
                for j in range(k, len(hits)):
                    length = hits[j] - first + 1
                    if length > reach:
                        break
                    if left[pairs[hits[j]]]:
                        left[pairs[hits[j]]] -= 1
                        shared += 1
                        best = max(best, (2 * shared / (max(length, size) + size), shared, hits[j]))
                last = best[2] + 2  # the word after the last bigram's first
                if best[0] >= self.least and self.declares(i, words[first:last], words[max(0, first - DENIAL_REACH) : first]):
                    near.append((-best[1], -best[0], i, first, best[2]))
        taken, found = bytearray(len(words)), []
        for _, dice, i, first, last in sorted(near):
            if 1 not in taken[first : last + 1]:
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                found.append((first, last + 1, self.names[i], -dice))
        return sorted(found)


def licenses_in(text: str, templates: Templates) -> list[dict]:
    """Licences that lines, paragraphs (between blank lines), the whole text or passages of it declare.

    A passage is listed if no other unit declares its licence on the same lines.
    """
    lines = [normalised(line) for line in text.split("\n")]
    units = [("line", i, 1) for i in range(len(lines))]
    blank = [-1, *(i for i, words in enumerate(lines) if not words), len(lines)]
    units += [("paragraph", a + 1, b - a - 1) for a, b in zip(blank, blank[1:]) if b - a > 2]
    if len(blank) > 2:
        units.append(("text", 0, len(lines)))
    found = []
    for unit, first, n in units:
        words = lines[first]
        if n > 1:
            if sum(map(len, lines[first : first + n])) - 1 > templates.largest:
                continue
            words = [w for line in lines[first : first + n] for w in line]
        if best := templates.best(words):
            found.append({"license": best[0], "unit": unit, "first_line": first, "n_lines": n, "dice": best[1]})
    known = {(f["license"], i) for f in found for i in range(f["first_line"], f["first_line"] + f["n_lines"])}
    ends = list(accumulate(map(len, lines)))
    for start, end, name, dice in templates.passages([w for line in lines for w in line]):
        first, last = bisect_right(ends, start), bisect_right(ends, end)
        if any((name, i) not in known for i in range(first, last + 1) if lines[i]):
            found.append({"license": name, "unit": "passage", "first_line": first, "n_lines": last - first + 1, "dice": dice})
    return found


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, list[str]] | None = None, least_dice: float = 0.8
) -> DataFrame:
    """``<id_col>, licenses`` of every document: where it declares which licence, and how near the wording is.

    A wording may reach over several lines; of equally near ones the shorter
    wording counts. Null and empty texts declare none. Other columns are not read.
    """
    known = Templates(templates or TEMPLATES, least_dice)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([
            ("license", pa.string()), ("unit", pa.string()), ("first_line", pa.int64()), ("n_lines", pa.int64()), ("dice", pa.float64())
        ]))
        for batch in slices(batches, "text"):
            found = [licenses_in(t or "", known) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], ["id", "licenses"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, licenses {KINDS}").withColumnRenamed("id", id_col)
