"""Finding licence notices in texts by winnowed fingerprints and alignment.

Every template is reduced to fingerprints: of each few neighbouring word pairs
the one with the lowest hash.  They form a small index from hash to place.  A
text that shares a fingerprint is aligned with the template in a narrow band
around the shared place, which tolerates changed, missing and added words and
tells how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.llm.shingles import WordHasher, shingle_hashes, text_bytes

# Public licence notices with the SPDX names of the licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
# What names the licence and its version in a short notice: one phrase of each
# group has to be there, however well the rest agrees.
NAMES = {
    "Licensed under the Apache License, Version 2.0.": (("Apache",), ("2.0", "v2.0", "2")),
    "Licensed under CC BY 4.0.": (("CC BY",), ("4.0",)),
    "Licensed under CC BY-NC 4.0.": (("CC BY-NC",), ("4.0",)),
    "Licensed under CC BY-SA 4.0.": (("CC BY-SA",), ("4.0",)),
    "This work is licensed under the GNU General Public License, version 3.": (
        ("GNU General Public", "the General Public"), ("3", "3.0", "v3", "v3.0")
    ),
    "Released under the MIT License.": (("MIT",),),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ("Mozilla",), ("2.0", "v2.0", "v.2.0", "2")
    ),
}
PAIR, WINDOW, BAND = 2, 3, 4
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"[^ \t\n\v\f\r]+")


_EDGE = re.compile(rb"(?<![^ \t\n\v\f\r])[(\"'\[]+|(?<![.,;:!?)\"'\]])[.,;:!?)\"'\]]+(?![^ \t\n\v\f\r])")


def without_punctuation(raw: bytes) -> bytes:
    """``raw`` with punctuation around words as spaces, so that places stay."""
    return _EDGE.sub(lambda m: b" " * len(m[0]), raw)


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest word-pair hash of every window, with its place."""
    hashes = shingle_hashes(words, PAIR)
    if len(hashes) <= WINDOW:
        places = np.array([hashes.argmin()]) if len(hashes) else np.empty(0, dtype=np.int64)
    else:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
        places = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return hashes[places], places


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Best alignment with ``template[i]`` near ``words[i + shift]``.

    Returns the number of matched words and the first and last (not included)
    word of the span they cover.
    """
    none = (0, 0, 0)  # matched, minus the span's length, start
    above = {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            options = [above.get(j, none), row.get(j - 1, none)]
            if words[j] == word:
                matched, _, start = above.get(j - 1, none)
                start = start if matched else j
                options.append((matched + 1, start - j - 1, start))
            row[j] = max(options)
        above = row
    matched, length, start = max(above.values(), default=none)
    return matched, start, start - length


def named(words: list[int], names: list[list[list[int]]]) -> bool:
    """Whether ``words`` hold a phrase of every group."""
    return all(
        any(words[i : i + len(phrase)] == phrase for phrase in group for i in range(len(words))) for group in names
    )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every licence notice in the texts: ``doc_id, license, coverage, start, end``.

    ``coverage`` is the share of the template's words found in order, at least
    ``LEAST_COVERAGE``, and the words that name the licence and its version must
    be there.  Punctuation around words doesn't count.  ``start`` and ``end`` (not included) count code points.
    Of notices that overlap only the best matched is reported.  Texts without
    a notice, null and empty ones have no row; rows without an id keep null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()

        def hashed(text: bytes) -> np.ndarray:
            return hasher(np.frombuffer(without_punctuation(text), dtype=np.uint8))

        templates = [hashed(text.encode()) for _, text in TEMPLATES]
        names_of = [
            [[hashed(phrase.encode()).tolist() for phrase in group] for group in NAMES.get(text, ())] for _, text in TEMPLATES
        ]
        index = defaultdict(list)
        for number, words in enumerate(templates):
            # All pairs of a template are indexed, as a text's windows may choose any of them.
            for place, value in enumerate(shingle_hashes(words, PAIR).tolist()):
                index[value].append((number, place))
        known = np.array(sorted(index), dtype=np.uint64)
        for batch in batches:
            found = []
            for row, raw in enumerate(text_bytes(batch.column("text"))):
                words = hashed(raw.tobytes())
                hashes, places = winnowed(words)
                hits = np.flatnonzero(np.isin(hashes, known))
                spans = set()
                for value, place in zip(hashes[hits].tolist(), places[hits].tolist()):
                    for number, at in index[value]:
                        template, first = templates[number], max(0, place - at - BAND)
                        part = words[first : place - at + len(template) + BAND]
                        matched, start, end = align(template, part, place - at - first)
                        # A version written another way may follow the last matched word.
                        notice = part[start : end + len(template) - matched].tolist()
                        if matched >= LEAST_COVERAGE * len(template) and named(notice, names_of[number]):
                            spans.add((-matched / len(template), -matched, first + start, first + end, TEMPLATES[number][0]))
                if not spans:
                    continue
                text = raw.tobytes().decode()
                starts_at = [m.start() for m in _WORD.finditer(without_punctuation(raw.tobytes()).decode())]
                taken: list[tuple[int, int]] = []
                for share, _, start, end, name in sorted(spans):
                    if all(end <= a or b <= start for a, b in taken):
                        taken.append((start, end))
                        found.append((row, name, -share, starts_at[start], _WORD.match(text, starts_at[end - 1]).end()))
            rows, names, shares, starts, ends = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["doc_id", "license", "coverage", "start", "end"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, coverage double, start long, end long"
    )
