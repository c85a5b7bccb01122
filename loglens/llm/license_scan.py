"""Finds licence notices in documents.

Texts are cut into overlapping windows of word shingles.  MinHash bands over a window
retrieve the licence templates that have a window like it; then the exact share of the
template's shingles that stand around that place decides.  Template windows begin at
every shingle, so a notice copied as it is always shares a window, and so all bands.  A
window that shares four of five of its shingles has a Jaccard similarity of 0.67 and so
shares a band with a chance of 99.1 %.

Many notices differ in a few words only, such as the version.  A template is therefore not
reported where another one fits better and has all the wording that was found of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.batches import annotate, mix, word_chunks
from loglens.llm.passages import combined
from loglens.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
BANDS, BAND_ROWS = 8, 2
#: Shingles in a window, and from one window to the next.  Templates of up to 4 shingles
#: are looked up shingle by shingle.
WINDOWS = ((1, 1), (4, 2), (16, 8))
_SLOTS = 20
_U64 = np.uint64

#: Names and wording of common licence notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _shingles(hashes: np.ndarray) -> np.ndarray:
    return combined(hashes, SHINGLE) if len(hashes) >= SHINGLE else hashes[:0]


def _band_keys(shingles: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(window start, band key) of all windows of ``size`` that begin at multiples of ``step``."""
    if size == 1:
        return np.arange(len(shingles)), shingles
    count = (len(shingles) - size) // step + 1
    if count < 1:
        return np.zeros(0, np.int64), shingles[:0]
    keys = []
    for band in range(BANDS):
        key = np.full(count, band + size, _U64)
        for row in range(BAND_ROWS):
            odd = _U64((2 * (band * BAND_ROWS + row) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            values = shingles * odd
            values ^= values >> _U64(29)
            if step > 1:
                values = values[: len(values) // step * step].reshape(-1, step).min(axis=1)
            least, width = values, size // step if step > 1 else size
            for shift in range(1, width):
                least = np.minimum(least[:count], values[shift : shift + count])
            key = key * _U64(0xC2B2AE3D27D4EB4F) + least[:count]
        keys.append(mix(key))
    return np.tile(np.arange(count) * step, BANDS), np.concatenate(keys)


class Index:
    """Band keys of all template windows."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.shingles = []
        keys, owners = [], []
        for i, (name, text) in enumerate(templates):
            found = [_shingles(c.hashes) for c in word_chunks(pa.array([text]))][0]
            if not len(found):
                raise ValueError(f"a licence template needs at least {SHINGLE} words: {name}")
            self.shingles.append(np.unique(found))
            size = max(s for s, step in WINDOWS if s + step - 1 <= len(found))
            own = np.unique(_band_keys(found, size, 1)[1])
            keys.append(own)
            owners.append(np.full(len(own), i))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self.keys >> _U64(64 - _SLOTS)] = True

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Distinct (shingle, template) rows where a band matches."""
        out = [np.zeros((0, 2), np.int64)]
        for size, step in WINDOWS:
            starts, keys = _band_keys(shingles, size, step)
            likely = np.flatnonzero(self.slots[keys >> _U64(64 - _SLOTS)])
            low = np.searchsorted(self.keys, keys[likely], "left")
            found = np.searchsorted(self.keys, keys[likely], "right") - low
            entry = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
            out.append(np.stack([np.repeat(starts[likely], found), self.owners[entry]], axis=1))
        return np.unique(np.concatenate(out), axis=0)


def _best(index: Index, found: dict[int, tuple[float, np.ndarray]]) -> dict[str, float]:
    """Share by name, from the share and the shingles found of each template."""
    best: dict[str, float] = {}
    for which, (share, wording) in found.items():
        better = (index.shingles[other] for other, (more, _) in found.items() if (more, -other) > (share, -which))
        if not any(np.isin(wording, template).all() for template in better):
            name = index.names[which]
            best[name] = max(share, best.get(name, 0))
    return best


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and licence: (doc_id, license, containment).

    ``templates`` are (name, text) pairs of at least five words.  ``containment`` is the
    largest share of a template's shingles found around one place, at least 0.8.  Of templates
    that differ in a few words the best fitting one counts; if several fit equally well, the
    first in the list.  Null and empty texts hold no notice.  Repeated rows each give their rows.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(templates or TEMPLATES))

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = index.value
        found: list[dict[int, tuple[float, np.ndarray]]] = [{} for _ in range(len(texts))]
        for chunk in word_chunks(texts):
            shingles, bounds = _shingles(chunk.hashes), chunk.bounds
            checked = set()
            for at, which in known.candidates(shingles).tolist():
                row = int(np.searchsorted(bounds, at, "right")) - 1
                template = known.shingles[which]
                span = len(template) + WINDOWS[-1][0]
                if (row, which, at // span) in checked:
                    continue
                checked.add((row, which, at // span))
                low, high = (at // span - 1) * span, (at // span + 2) * span
                near = shingles[max(low, bounds[row]) : max(min(high, bounds[row + 1] - SHINGLE + 1), 0)]
                present = np.isin(template, near)
                share = float(present.mean())
                if share >= CONTAINMENT:
                    most, wording = found[chunk.first_row + row].get(which, (0.0, template[:0]))
                    found[chunk.first_row + row][which] = max(share, most), np.union1d(wording, template[present])
        return [pa.array([list(_best(known, f).items()) for f in found], pa.map_(pa.string(), pa.float64()))]

    found = annotate(docs, compute, "licenses map<string, double>", ["doc_id"])
    return found.select("row.doc_id", F.explode("licenses").alias("license", "containment"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
