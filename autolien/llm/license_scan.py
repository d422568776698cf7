"""Licence notices in texts, by the Dice coefficient over word bigrams.

The words of a whole text are compared with the notices below and with the full
texts in ``licenses/``, wherever a notice stands and however its lines are wrapped.
A passage begins and ends with a bigram of the template.  It reaches a coefficient t
if its shared bigrams, at 2 - t each, outweigh the others, at t each, by t for each
bigram of the template; so the best passage is a run with the highest sum, which one
walk over the shared bigrams finds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from autolien.llm.common import by_batch, sliced, texts

#: Notices by SPDX identifier, as projects write them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                "(at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
]
THRESHOLD = 0.8
WORD = re.compile(r"[a-z0-9]+")
SCHEMA = "doc_id long, licenses array<string>, license string, dice double, passage string"


def full_texts() -> list[tuple[str, str]]:
    """Licence texts by SPDX identifier, the name of their file."""
    folder = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licenses")
    found = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            found.append((name.removesuffix(".txt"), f.read()))
    return found


def lower(text: str) -> str:
    """In lower case, with every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(lower(text))
    return list(zip(words, words[1:]))


class Templates:
    def __init__(self, templates: list[tuple[str, str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        self.names = [name for name, _ in templates]
        self.sets = [set(bigrams(t)) for _, t in templates]
        self.having: dict[tuple[str, str], list[int]] = {}
        for i, own in enumerate(self.sets):
            for b in own:
                self.having.setdefault(b, []).append(i)

    def runs(self, places: Iterable[int], own: list[tuple[str, str]], size: int) -> Iterator[tuple[int, int]]:
        """First and last place of the runs that reach the threshold.  A bigram that
        a run has already counts no more."""
        t, total, best, first, last, at = self.threshold, 0.0, 0.0, 0, 0, None
        seen: set[tuple[str, str]] = set()
        for p in places:
            total -= t * (abs(p - at) - 1) if at is not None else 0
            if total <= 0:
                if best >= t * size - 1e-9:
                    yield min(first, last), max(first, last)
                total, best, first, seen = 0.0, 0.0, p, set()
            if own[p] not in seen:
                seen.add(own[p])
                total += 2 - t
            if total > best:
                best, last = total, p
            at = p
        if best >= t * size - 1e-9:
            yield min(first, last), max(first, last)

    def matches(self, text: str) -> list[tuple[float, str, str]]:
        """``(coefficient, licence, passage)``, the best first."""
        own = bigrams(text)
        places: dict[int, list[int]] = {}
        for p, b in enumerate(own):
            if b in self.having:
                for i in self.having[b]:
                    places.setdefault(i, []).append(p)
        found, words = set(), None
        for i, at in places.items():
            size = len(self.sets[i])
            if (2 - self.threshold) * len(at) < self.threshold * size - 1e-9:
                continue  # even without other words between them they would not suffice
            # From the end too: a piece of a notice before a whole one may join its run.
            for first, last in {*self.runs(at, own, size), *self.runs(reversed(at), own, size)}:
                passage = set(own[first:last + 1])
                dice = 2 * len(passage & self.sets[i]) / (size + len(passage))
                words = words or [m.span() for m in WORD.finditer(lower(text))]
                found.add((dice, self.names[i], text[words[first][0]:words[last + 1][1]]))
        return sorted(found, key=lambda m: (-m[0], m[1], m[2]))


def scan_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs(doc_id, text)`` -> the licences whose notices or texts a text holds, and the best
    match with its coefficient and passage (ties: by name, then by passage).  One row
    per input row; without a notice the list is empty and the rest null."""
    known = TEMPLATES + full_texts()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(known, threshold)
        for batch in sliced(batches):
            found = [templates.matches(t) for t in texts(batch)]
            best = [m[0] if m else (None, None, None) for m in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([sorted({m[1] for m in f}) for f in found], pa.list_(pa.string())),
                 pa.array([b[1] for b in best], pa.string()), pa.array([b[0] for b in best], pa.float64()),
                 pa.array([b[2] for b in best], pa.string())],
                ["doc_id", "licenses", "license", "dice", "passage"])

    return by_batch(docs, ["doc_id", "text"], SCHEMA, rows)
