"""Recognition of license notices by their words, in texts of any layout.

A notice counts as found where nearly all words of a template follow in order with few others
between them; line breaks, comment marks and punctuation do not matter. Short notices must hold
every word that names the license or its version, and no other license's name. A count of the
template's rarer words rules out the places where that is impossible, and only those.

Where several templates explain the same words, each compresses the passage as a raw zstandard
dictionary. The one that saves most wins, and its exact differences in wording are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from stratum.llm.batches import text_slices

def _gnu(license_name: str, version: str) -> str:
    # The words before tell a program from a library or a file, not one license from another.
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {license_name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )


def _creative_commons(code: str, name: str, version: str = "4.0") -> list[str]:
    if version != "4.0":
        return [f"Licensed under CC {code} {version}", f"licensed under a Creative Commons {name} {version} Unported License"]
    return [
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {name} 4.0 International Public License",
    ]


#: Endings of the Creative Commons licenses before version 4.0, by the ending of their identifier.
_OLDER_TERMS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivs",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivs",
}
#: Short notices, file headers and titles in common use, by SPDX identifier; a license may have several wordings.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "Apache-1.1": ["The Apache Software License, Version 1.1", "Licensed under the Apache License, Version 1.1"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "GPL-1.0": [
        "This work is licensed under the GNU General Public License, version 1",
        _gnu("General Public License", "1"),
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        _gnu("General Public License", "2"),
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        _gnu("General Public License", "3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2",
        _gnu("Library General Public License", "2"),
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "LGPL-2.1": [_gnu("Lesser General Public License", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [_gnu("Lesser General Public License", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": [_gnu("Affero General Public License", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **{
        f"CC-BY{code}-{version}": _creative_commons(f"BY{code}", f"Attribution{name}", version)
        for version in ("2.0", "2.5", "3.0")
        for code, name in _OLDER_TERMS.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
#: Share of a template's words that must be there.
LEAST_WORDS = 0.85
#: Templates with fewer words are notices that refer to a license by name; longer ones are its terms.
TERMS_WORDS = 60
#: Words that tell one license from another, besides all words with a digit and Creative Commons' "attribution-...".
NAMES = frozenset("affero apache boost bsd-style eclipse lesser library mit mit-style mozilla".split())
#: Words too common to tell where a notice may be.
COMMON = frozenset("a an and any are as at be by for from in is it not of on or that the this to with you your".split())

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _is_name(word: str) -> bool:
    return word in NAMES or word.startswith("attribution")


def license_texts() -> dict[str, str]:
    """Terms of the common licenses by SPDX identifier, from the files beside this module."""
    files = resources.files("stratum.llm").joinpath("license_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name)}


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] | None = None
) -> DataFrame:
    """One row per notice found: the id column, ``license``, ``position``, ``reduction``, ``share``, ``differences``.

    ``position`` is the notice's first character in the text, ``reduction`` the share of its
    compressed size that the template saves, ``share`` the share of the template's words found in
    order, and ``differences`` lists the words missing (``-word``). NULL and empty texts have no
    notices; repeated rows are scanned each. Without ``notices``, those above and the full
    license texts are looked for.
    """
    schema = StructType(
        [StructField("id", docs.schema[id_col].dataType), StructField("license", StringType()), StructField("position", LongType())]
        + [StructField("reduction", DoubleType()), StructField("share", DoubleType()), StructField("differences", ArrayType(StringType()))]
    )
    wordings = tuple((name, text) for name, texts in (notices or NOTICES).items() for text in texts)
    if not notices:
        wordings += tuple(license_texts().items())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    return texts.mapInArrow(lambda batches: _scan(batches, wordings, schema), schema).withColumnRenamed("id", id_col)


class Template:
    """One wording, prepared for search in texts whose words are numbered by ``numbers``."""

    def __init__(self, name: str, text: str, numbers: dict[str, int]):
        self.name, self.words = name, [w.lower() for w in _WORD.findall(text)]
        codes = [numbers[w] for w in self.words]
        size = len(codes)
        self.all = (1 << size) - 1
        self.spare = int((1 - LEAST_WORDS) * size + 1e-9)
        #: Words that a notice may take up, others between its own included.
        self.span = size + size // 4
        self.forward: dict[int, int] = {}
        self.backward: dict[int, int] = {}
        for k, code in enumerate(codes):
            self.forward[code] = self.forward.get(code, 0) | 1 << k
            self.backward[code] = self.backward.get(code, 0) | 1 << size - 1 - k
        refers = size < TERMS_WORDS
        #: Codes that a notice must have, and names of other licenses that it must not have.
        self.needed = {c for c, w in zip(codes, self.words) if refers and (_is_name(w) or any(x.isdigit() for x in w))}
        self.foreign = {c for w, c in numbers.items() if refers and _is_name(w)} - set(codes)
        rare = [c for c, w in zip(codes, self.words) if w not in COMMON]
        self.marks = rare if len(rare) > self.spare else codes
        raw = zstandard.ZstdCompressionDict(text.lower().encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=raw, write_content_size=False)

    def read(self, codes: list[int], masks: dict[int, int], enough: int) -> tuple[int, int]:
        """Most template words found in order, and the words read until then; stops at ``enough``.

        A row of the longest-common-subsequence table is one integer, with a zero bit where it rises.
        """
        row, most, at = self.all, 0, 0
        for k, code in enumerate(codes, 1):
            same = row & masks.get(code, 0)
            if same:
                row = (row + same | row - same) & self.all
                found = len(self.words) - row.bit_count()
                if found > most:
                    most, at = found, k
                    if most >= enough:
                        break
        return most, at

    def find(self, codes: list[int]) -> Iterator[tuple[int, int]]:
        """Start and stop of every notice in a text, from first to last."""
        size, start = len(self.words), 0
        while True:
            found, length = self.read(codes[start:], self.forward, size - self.spare)
            if found < size - self.spare:
                return
            stop = start + length
            first = stop - self.read(codes[start:stop][::-1], self.backward, found)[1]
            if stop - first > self.span:
                start = first + 1
                continue
            # The least that suffices is found; take in what else the notice has.
            low, high = max(start, stop - self.span), first + self.span
            found = self.read(codes[low:high], self.forward, size)
            stop = low + found[1]
            first = stop - self.read(codes[low:stop][::-1], self.backward, found[0])[1]
            here = set(codes[first:stop])
            if self.needed <= here and not self.foreign & here:
                yield first, stop
                start = stop
            else:
                start = first + 1

    def pairs(self, codes: list[int]) -> dict[int, int]:
        """Places of the template's words that are there, each with its place in ``codes``."""
        rows = [self.all]
        for code in codes:
            same = rows[-1] & self.forward.get(code, 0)
            rows.append((rows[-1] + same | rows[-1] - same) & self.all)
        found, i, j = {}, len(self.words), len(codes)
        while i and j:
            if rows[j] >> i - 1 & 1:
                i -= 1
            else:
                j -= 1
                if rows[j] >> i - 1 & 1:
                    i -= 1
                    found[i] = j
        return found


@lru_cache(maxsize=4)
def _templates(wordings: tuple) -> tuple[dict[str, int], list[Template], np.ndarray]:
    """Numbers of all words in the wordings, the templates, and which numbers are marks of each."""
    words = sorted({w.lower() for _, text in wordings for w in _WORD.findall(text)} | NAMES)
    numbers = {w: k for k, w in enumerate(words, 1)}
    templates = [Template(name, text, numbers) for name, text in wordings]
    marks = np.zeros((len(templates), len(numbers) + 1), bool)
    for k, template in enumerate(templates):
        marks[k, template.marks] = True
    return numbers, templates, marks


def _places(codes: np.ndarray, stops: np.ndarray, template: Template, marks: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, start and stop of all stretches in which enough marks are near each other."""
    marked = np.flatnonzero(marks[codes])
    least = len(template.marks) - template.spare
    near = marked[: max(0, len(marked) - least + 1)]
    near = near[marked[least - 1 :] - near < template.span]
    if not len(near):
        return
    doc = np.searchsorted(stops, near, "right")
    new = np.flatnonzero((np.diff(near) > 2 * template.span) | (np.diff(doc) > 0)) + 1
    for low, high in zip([0, *new], [*new, len(near)]):
        k = int(doc[low])
        begin = int(stops[k - 1]) if k else 0
        yield k, max(begin, int(near[low]) - template.span), min(int(stops[k]), int(near[high - 1]) + template.span)


def _scan(batches: Iterator[pa.RecordBatch], wordings: tuple, schema: StructType) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string())]
    numbers, templates, marks = _templates(wordings)
    for batch in text_slices(batches, "text"):
        texts = batch.column("text").to_pylist()
        coded = [[numbers.get(w.lower(), 0) for w in _WORD.findall(text)] for text in texts]
        stops = np.cumsum([len(c) for c in coded])
        codes = np.fromiter((c for each in coded for c in each), np.int32, int(stops[-1]))
        found: dict[int, list] = {}
        for template, own in zip(templates, marks):
            for k, low, high in _places(codes, stops, template, own):
                offset = low - (int(stops[k - 1]) if k else 0)
                part = codes[low:high].tolist()
                found.setdefault(k, []).extend((template, offset + a, part[a:b]) for a, b in template.find(part))
        doc, rows = [], []
        for k in sorted(found):
            for row in _best(texts[k], found[k]):
                doc.append(k)
                rows.append(row)
        columns = [pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc, pa.int64())), *columns], names=schema.names)


def _best(text: str, found: list[tuple[Template, int, list[int]]]) -> list[tuple[str, int, float, float, list[str]]]:
    """License, position, reduction, share and differences of a text's notices, in the text's order.

    Of several templates that match mostly the same words, the one that saves most bytes
    counts, then the one with the most of these words, then the one with the fewest differences.
    """
    spans = [m.span() for m in _WORD.finditer(text)]
    ranked = []
    for template, start, codes in found:
        pairs = template.pairs(codes)
        position = spans[start][0]
        raw = text[position : spans[start + len(codes) - 1][1]].lower().encode()
        alone = len(zstandard.ZstdCompressor(level=9, write_content_size=False).compress(raw))
        saved = alone - len(template.compressor.compress(raw))
        share = len(pairs) / len(template.words)
        missing = [f"-{w}" for i, w in enumerate(template.words) if i not in pairs]
        at = {start + j for j in pairs.values()}
        ranked.append((-saved, -len(pairs), -share, template.name, position, saved / alone, at, missing))
    taken: set[int] = set()
    result = []
    for _, _, share, name, position, reduction, at, missing in sorted(ranked, key=lambda x: x[:5]):
        if 2 * len(at & taken) <= len(at):
            taken |= at
            result.append((name, position, reduction, -share, missing))
    return sorted(result, key=lambda x: x[1])
