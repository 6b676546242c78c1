"""Find licence notices in documents by patience alignment with known templates.

Words that occur once in both template and text anchor the alignment; the
longest increasing run of anchors is kept and the gaps between them are aligned
the same way.  A notice is found when the aligned words cover most of its
template.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.llm.words import LETTERS, cut_words, groups, text_bytes, word_hashes
from lessonlens.sources.tables import table_path

# Customary notices of common licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."),
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
}


def increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = below[i]
    return chain[::-1]


def patience_align(template: list[int], text: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions (template, text) of equal words, in order in both."""
    pairs: list[tuple[int, int]] = []
    open_gaps = [(0, len(template), 0, len(text))]
    while open_gaps:
        a, a_end, b, b_end = open_gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        counts = Counter(template[a:a_end]), Counter(text[b:b_end])
        place = {word: j for j, word in enumerate(text[b:b_end], b) if counts[1][word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(template[a:a_end], a)
                   if counts[0][word] == 1 and word in place]
        if not anchors:
            continue
        kept = [anchors[i] for i in increasing([j for _, j in anchors])]
        pairs.extend(kept)
        edges = [(a - 1, b - 1), *kept, (a_end, b_end)]
        open_gaps.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]))
    return sorted(pairs)


def overlaps(text: np.ndarray, uses: np.ndarray, width: int) -> np.ndarray:
    """Words that the window from each position shares with a template, each at most as often as it has them.

    ``uses`` has the template's count of every word number; negative numbers are foreign words.
    """
    at = np.flatnonzero((text >= 0) & (uses[text] > 0))
    at = at[np.argsort(text[at], kind="stable")]
    word = text[at]
    # An occurrence counts in windows that do not hold as many earlier ones as the template has.
    earlier = np.arange(len(at)) - uses[word]
    full = (earlier >= 0) & (word[earlier] == word)
    begin = np.maximum(np.where(full, at[earlier] + 1, 0), at - width + 1)
    steps = np.bincount(np.maximum(begin, 0), minlength=len(text) + 1) - np.bincount(at + 1, minlength=len(text) + 1)
    return np.cumsum(steps)[:-1]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """Licence notices in documents: ``doc_id``, ``license``, ``coverage``, ``first_word``, ``last_word``.

    ``notices`` maps names to texts, a list short enough for every task.  Words
    are compared without case and punctuation.  Every place of a notice is
    reported, the best ones first where they overlap; a notice inside the place of
    one with more matching words is left out, so a full header does not also
    report its first line.  Text in between may stretch a notice by a quarter.
    Null and empty texts hold none; repeated rows are reported again.
    """
    names = list(notices or NOTICES)
    cut = cut_words([(notices or NOTICES)[n].encode() for n in names], LETTERS)
    hashes = word_hashes(cut, LETTERS)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    templates = [numbers[i:j].tolist() for i, j in zip(cut.first, cut.first[1:])]
    uses = np.stack([np.bincount(t, minlength=len(vocabulary)) for t in templates], axis=1)
    lengths = np.maximum(uses.sum(axis=0), 1)

    def places(template: int, text: np.ndarray) -> list[tuple[float, int, int, int]]:
        """Coverage, matching words and word range of every place of the notice, none overlapping another."""
        width = lengths[template] + lengths[template] // 4
        shared = overlaps(text, uses[:, template], width)
        # A window that begins with a foreign word holds no more of the notice than the next one.
        begins = np.flatnonzero((shared >= coverage * lengths[template]) & np.isin(text, templates[template]))
        passed = []
        for begin in begins.tolist():
            pairs = patience_align(templates[template], text[begin:begin + width].tolist())
            if len(pairs) / lengths[template] >= coverage:
                passed.append((len(pairs), begin + pairs[0][1], begin + pairs[-1][1]))
        taken, kept = np.zeros(len(text), bool), []
        for matching, begin, end in sorted(set(passed), key=lambda p: (-p[0], p[2] - p[1], p[1])):
            if not taken[begin:end + 1].any():
                taken[begin:end + 1] = True
                kept.append((matching / lengths[template], matching, begin, end))
        return sorted(kept, key=lambda p: p[2])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            cut = cut_words(batch.column("text").to_pylist(), LETTERS)
            hashes = word_hashes(cut, LETTERS)
            near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            numbers = np.where(vocabulary[near] == hashes, near, -1)
            present = np.zeros((len(batch), len(vocabulary)), np.int64)
            present[cut.doc[numbers >= 0], numbers[numbers >= 0]] = 1
            rows = []
            # No alignment covers more of a template than the words it shares with the text.
            hopeful = np.argwhere(present @ uses >= coverage * lengths)
            for doc in np.unique(hopeful[:, 0]):
                text = numbers[cut.first[doc]:cut.first[doc + 1]]
                found = {names[t]: places(t, text) for t in hopeful[hopeful[:, 0] == doc, 1]}
                for name, place in ((name, place) for name in found for place in found[name]):
                    # Of each notice, only the last place that begins no later can hold this one.
                    around = (p[bisect_right(p, place[2], key=lambda x: x[2]) - 1] for p in found.values() if p and p[0][2] <= place[2])
                    if not any(place[3] <= p[3] and p[1] > place[1] for p in around):
                        rows.append({"doc_id": batch.column("doc_id")[int(doc)].as_py(), "license": name,
                                     "coverage": float(place[0]), "first_word": place[2], "last_word": place[3]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64())])
    return text_bytes(docs, F.col("doc_id").cast("long")).mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long")


def license_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(spark.read.parquet(table_path(base_dir, "documents")))
