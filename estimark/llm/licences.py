"""Finding licence notices in texts.

Texts and templates are compared as sets of word bigrams, in lower case and
without punctuation, by the Dice coefficient. Each line, each paragraph and the
whole text is compared, and each stretch of bigrams that templates have, which is
how a notice inside a line stands out. A part can only reach the threshold with a
template of similar size, and only if enough of its bigrams are in any template at
all; these two bounds settle nearly all parts before a template is looked at.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.llm.words import pieces, shingle_hashes, split_bytes, text_bytes, word_hashes
from estimark.session import ship_package

# Notices by which works commonly name their licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)

TEMPLATES += tuple((name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES}))

_NORMAL = np.full(256, 32, dtype=np.uint8)
_NORMAL[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_NORMAL[65:91] = range(97, 123)


def _bigrams(text: str) -> frozenset[int]:
    words = split_bytes(_NORMAL[np.frombuffer(text.encode(), np.uint8)], np.array([0, len(text.encode())]))
    return frozenset(shingle_hashes(word_hashes(words), 2).tolist())


def _stretches(hit: np.ndarray, text: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of hits begin and end, over ``gap`` others in between at
    most; each stretch is in one text."""
    at = np.flatnonzero(hit)
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (np.diff(at) > gap + 1) | (text[at[1:]] != text[at[:-1]])
    edge = np.flatnonzero(new)
    return at[edge[:-1]], at[edge[1:] - 1] + 1


def licence_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.85) -> DataFrame:
    """(doc_id, licence, dice, notice): the licences named in each document.

    A part names the licence of the template nearest to it, if their Dice
    coefficient is ``least`` or more. ``notice`` is the text of the best such
    part for each document and licence.

    ``docs`` has (doc_id, text), ``templates`` pairs of licence and notice.
    Several templates may stand for one licence. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted(((len(b), name, b) for name, text in templates if (b := _bigrams(text))), key=lambda x: x[0])
        sizes = [k[0] for k in known]
        sieve = np.zeros(1 << 20, dtype=bool)
        for _, _, bigrams in known:
            sieve[np.fromiter(bigrams, np.uint64) >> np.uint64(44)] = True
        for piece in pieces(batches):
            data, at = text_bytes(piece.column("text"))
            words = split_bytes(_NORMAL[data], at)
            pairs = shingle_hashes(word_hashes(words), 2)
            text = words.text
            hit = sieve[pairs >> np.uint64(44)] & (text[1:] == text[:-1])
            hits = np.append(0, np.cumsum(hit))
            lines = np.union1d(at, np.flatnonzero(data == 10))
            first = np.searchsorted(words.start, lines)
            # A line without words ends a paragraph.
            blank = np.union1d(at, lines[:-1][first[1:] == first[:-1]])
            parts = []  # (begin, end) of their bigrams
            for bounds in (lines, blank, at):
                word = np.searchsorted(words.start, bounds)
                parts.append((word[:-1], word[1:] - 1))
            # A changed word spoils two bigrams.
            parts += [_stretches(hit, text, gap) for gap in (0, 2)]
            best: dict[tuple[int, str], tuple[float, int, int]] = {}
            for begin, end in parts:
                some = np.flatnonzero(end > begin)
                inside = hits[end[some]] - hits[begin[some]]
                # Repeated bigrams count once in the end, so only the hits bound the part's size.
                for k in some[inside >= min(sizes, default=1) * least / (2 - least)].tolist():
                    part = frozenset(pairs[begin[k] : end[k]].tolist())
                    low, high = len(part) * least / (2 - least), len(part) * (2 - least) / least
                    near = known[bisect_left(sizes, low) : bisect_right(sizes, high)]
                    dice, name = max(((2 * len(part & b) / (len(part) + len(b)), name) for _, name, b in near), default=(0.0, ""))
                    key = (int(text[begin[k]]), name)
                    if dice >= least and dice > best.get(key, (0.0,))[0]:
                        best[key] = (dice, int(words.start[begin[k]]), int(words.end[end[k]]))
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id").take(pa.array([d for d, _ in best], pa.int64())),
                    "licence": pa.array([n for _, n in best], pa.string()),
                    "dice": pa.array([v[0] for v in best.values()], pa.float64()),
                    "notice": pa.array([data[a:b].tobytes().decode() for _, a, b in best.values()], pa.string()),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, licence string, dice double, notice string")
