"""Licence notices in documents: MinHash retrieval over text windows, verified by containment.

Every text is cut into overlapping windows a little longer than each notice. A window and a
notice that agree on the smallest hash of their shingles under one of several hash functions
(one band each) form a candidate. The number of bands follows from the lowest similarity
that a window around a match can have. A candidate is a match if the window holds at least
the asked share of the notice's shingles, counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.schemas import extended
from keelson.llm.word_windows import mix, text_groups

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
MAX_NOTICE_BYTES = 16 << 20

# Notices and opening sentences by which widely used licences are declared. Where licences share
# an opening, it bears the name of the family; the full texts in ``licenses`` tell them apart.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("LGPL", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This project is licensed under the zlib License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
NOTICES += [
    (f"{name}-{version}", f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
                          f"License as published by the Free Software Foundation, either version {version[0]} of the License, or (at your option) any later version")
    for name, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))
]

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for code, title in CREATIVE_COMMONS.items():
    for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NOTICES.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}"))
        NOTICES += [(f"CC-{code}-{version}", f"{start} {article} Creative Commons {title} {version} {area} License")
                    for start in ("Licensed under", "This work is licensed under") for article in ("a", "the")]


def known_notices() -> list[tuple[str, str]]:
    """``NOTICES`` and the full texts of common licences."""
    files = sorted((f for f in (resources.files("keelson.llm") / "licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return NOTICES + [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]


def band_count(similarity: float, miss: float = MISS_PROBABILITY) -> int:
    """Bands of one hash each by which a pair of this similarity is missed with probability ``miss`` at most."""
    return 1 if similarity >= 1 else math.ceil(math.log(miss) / math.log(1 - similarity))


class NoticeIndex:
    """The MinHash bands of all notices, grouped by their number of shingles."""

    def __init__(self, notices: list[tuple[str, str]], containment: float):
        self.names, self.shingles, self.containment = [], [], containment
        for name, text in notices:
            for _, words in text_groups(pa.array([text], pa.string()), punctuation=False):
                found = np.unique(words.windows(SHINGLE_WORDS, whole_if_short=False)[1])
                if len(found):
                    self.names.append(name)
                    self.shingles.append(found)
        self.sizes = {}
        for size in sorted({len(s) for s in self.shingles}):
            step = max(1, size // 4)
            similarity = containment * size / (size + step - 1 + (1 - containment) * size) if size > 1 else 1
            seeds = mix(np.arange(1, band_count(similarity) + 1, dtype=np.uint64))
            own = [i for i, s in enumerate(self.shingles) if len(s) == size]
            self.sizes[size] = (step, seeds, own, [np.array([mix(self.shingles[i] ^ seed).min() for i in own]) for seed in seeds])

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, first shingle, last shingle + 1) of every window that shares a band with a notice."""
        found = set()
        most = max((len(seeds) for _, seeds, _, _ in self.sizes.values()), default=0)
        for band in range(most if len(hashes) else 0):
            mixed = None
            for size, (step, seeds, own, lowest) in self.sizes.items():
                if band >= len(seeds):
                    continue
                mixed = mix(hashes ^ seeds[band]) if mixed is None else mixed
                blocks = np.minimum.reduceat(mixed, np.arange(0, len(mixed), step)) if step > 1 else mixed
                span = -(-(size - 1) // step) + 1
                for i, low in zip(own, lowest[band]):
                    for block in np.flatnonzero(blocks == low).tolist():
                        for first in range(max(0, block - span + 1), block + 1):
                            if blocks[first: first + span].min() == low:
                                found.add((i, first * step, min((first + span) * step, len(hashes))))
        return found


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per notice found in a text: ``doc_id``, ``license``, ``containment`` and ``passage``.

    ``notices`` are (licence, text) pairs, ``known_notices()`` if not given; those of fewer than
    five words are ignored, and case and punctuation don't count. Where matches overlap, the one
    with the most shingles found stays, less those it lacks: a full text wins over its opening
    sentence, and of similar licences the one whose own clauses are there. A NULL or short text
    has no match.
    """
    notices = known_notices() if notices is None else notices
    if sum(len(text) for _, text in notices) > MAX_NOTICE_BYTES:
        raise ValueError(f"notices of more than {MAX_NOTICE_BYTES} characters")
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, min_containment).__dict__)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex.__new__(NoticeIndex)
        index.__dict__.update(shared.value)
        for batch in batches:
            for at, words in text_groups(batch["text"], punctuation=False):
                start, hashes = words.windows(SHINGLE_WORDS, whole_if_short=False)
                matches = []
                for notice, first, last in index.candidates(hashes):
                    own = first + np.flatnonzero(np.isin(hashes[first:last], index.shingles[notice]))
                    texts = words.text[start[own]]
                    for text in np.unique(texts).tolist():
                        hit = own[texts == text]
                        held, size = len(np.unique(hashes[hit])), len(index.shingles[notice])
                        share = held / size
                        if share >= index.containment:
                            matches.append((size - 2 * held, -len(hit), int(start[hit[0]]), int(start[hit[-1]]) + SHINGLE_WORDS, index.names[notice], text, share))
                taken, rows = [], []
                for _, _, first, last, name, text, share in sorted(matches):
                    if all(last <= a or first >= b for a, b in taken):
                        taken.append((first, last))
                        rows.append((at + text, name, share, words.data[words.start[first]: words.end[last - 1]].tobytes().decode("utf-8", "replace")))
                if rows:
                    which, names, shares, passages = zip(*sorted(rows))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(which)), pa.array(names), pa.array(shares), pa.array(passages)],
                                                     names=["doc_id", "license", "containment", "passage"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, extended(rows.select("doc_id").schema, "license string, containment double, passage string"))
