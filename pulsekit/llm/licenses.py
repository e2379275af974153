"""Finding licence notices in documents.

Overlapping windows of a text are hashed with MinHash; a text with a window
that agrees with a template in any band is a candidate. Each copy of the
template in it is then told from the next, and the share of the template's
shingles that the copy really contains decides, with the words that tell the
licence from its neighbours. Where matches overlap, the longest counts.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekit.llm.contamination import words_of
from pulsekit.llm.frames import list_array, map_texts
from pulsekit.llm.shingles import SHINGLE, ShingleHasher, hash_family

#: Bands of one hash each. A window that holds a template shares at least a
#: fifth of its shingles with it, so all bands miss it once in 1,200 times at
#: most; a window that holds little else is all but never missed.
BANDS = 32
#: Share of a template's shingles that a match contains.
CONTAINMENT = 0.8



def full_text(name: str, *telling: str) -> str:
    """A licence's text from this package, with the ``telling`` words in braces."""
    text = " ".join((Path(__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8").split())
    for words in telling:
        before, found, after = text.partition(words)
        if not found:
            raise ValueError(f"{name} has no words {words!r}")
        text = f"{before}{{{words}}}{after}"
    return text


#: What a text under a licence says before the licence's name.
OPENINGS = [f"{verb} under{article}" for verb in ("This work is licensed", "Licensed", "Released", "Distributed", "Available", "Published") for article in ("", " the", " a", " the terms of the")]
#: Names of licences as notices give them.
NAMES: Mapping[str, tuple[str, ...]] = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "GNU AGPLv3", "AGPLv3", "AGPL v3", "AGPL-3.0", "AGPL version 3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPLv2", "GNU GPL v2", "GPLv2", "GPL v2", "GPL-2.0", "GPL version 2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPLv3", "GNU GPL v3", "GPLv3", "GPL v3", "GPL-3.0", "GPL version 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL v2.1", "LGPL-2.1", "LGPL version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "GNU LGPLv3", "LGPLv3", "LGPL v3", "LGPL-3.0", "LGPL version 3"),
    "LicenseRef-BSD": ("BSD License",),
    "LicenseRef-GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "LicenseRef-LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "MIT": ("MIT License", "MIT"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "Unlicense": ("Unlicense",),
}
#: Licences whose whole text is in this package, with the words that tell it from others.
TEXTS: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (), "Artistic-1.0-Perl": (), "BSD-2-Clause": (), "BSD-3-Clause": ("Neither the name of",), "BSD-4-Clause": ("All advertising materials mentioning",),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike 4.0 International Public License",), "CC0-1.0": (), "GFDL-1.2": ("Version 1.2, November 2002",), "GFDL-1.3": ("Version 1.3, 3 November 2008",),
    "GPL-2.0": ("By contrast, the GNU General Public License",), "GPL-3.0": ("The GNU General Public License is a free",), "ISC": (), "LGPL-2.0": ("GNU Library General Public License",), "LGPL-2.1": ("GNU Lesser General Public License",),
    "LGPL-3.0": (), "MIT": (), "MPL-1.1": (), "MPL-2.0": (), "OFL-1.1": (), "Unlicense": (),
}
#: Other standard notices.
OTHERS: Mapping[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "{GNU Affero General Public License Version 3}, 19 November 2007",
        "The {GNU Affero General Public License} is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software",
    ),
    "Apache-2.0": ('Licensed under the Apache License, {Version 2.0} (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "creativecommons.org/publicdomain/zero/1.0"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "LicenseRef-BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}", "This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
}


def standard_notices() -> dict[str, tuple[str, ...]]:
    """Whole texts, file headers and short notices of the common licences."""
    found: dict[str, list[str]] = defaultdict(list)
    names = dict(NAMES)
    for parts in ("Attribution", "Attribution-ShareAlike", "Attribution-NonCommercial", "Attribution-NoDerivatives", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives"):
        code = parts.replace("Attribution", "BY").replace("ShareAlike", "SA").replace("NonCommercial", "NC").replace("NoDerivatives", "ND")
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            title = f"Creative Commons {parts if version == '4.0' else parts.replace('NoDerivatives', 'NoDerivs')} {version}"
            names[f"CC-{code}-{version}"] = (f"CC {code} {version}", title, f"{title} {scope} License")
            found[f"CC-{code}-{version}"].append(f"{{creativecommons.org/licenses/{code}/{version}}}")
        found[f"CC-{code}-4.0"].append(f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {{Creative Commons {parts} 4.0}} International Public License")
    for kind, name, versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",))):
        for version in versions:
            for form in (f"as published by the Free Software Foundation, either {{version {version}}} of the License", f"as published by the Free Software Foundation, {{version {version}}} of the License", f"{{version {version}}} as published by the Free Software Foundation"):
                found[f"{kind}-{version if '.' in version else version + '.0'}"].append(f"under the terms of the {{GNU {name} Public License}} {form}")
    for name, texts in names.items():
        found[name] += [f"{opening} {{{text}}}" for opening in OPENINGS for text in texts]
    for name, telling in TEXTS.items():
        found[name].append(full_text(name, *telling))
    for name, texts in OTHERS.items():
        found[name] += texts
    for name, texts in found.items():
        if not name.startswith("LicenseRef-"):
            texts.append(f"{{SPDX-License-Identifier: {name}}}")
    return {name: tuple(texts) for name, texts in sorted(found.items())}


#: Notices by licence (SPDX identifiers; those of no listed licence begin with
#: LicenseRef). A match has the words in braces as they stand.
NOTICES: Mapping[str, tuple[str, ...]] = standard_notices()


class Match(NamedTuple):
    """A copy of a template in a text, between two words."""

    first: int
    end: int
    name: str
    size: int
    share: float


class Notice(NamedTuple):
    """A template: its telling words, and its distinct shingles in order, where each first stands, and which stand there only."""

    name: str
    telling: list[bytes]
    shingles: np.ndarray
    offsets: np.ndarray
    single: np.ndarray

    def copies(self, at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(first, last, number of distinct shingles)`` of each run of the template's shingles.

        ``hashes`` are a text's shingles at the places ``at``. Places in the
        template rise within a copy; where they fall by more than half of it,
        the next copy has begun.
        """
        index, hit = look_up(self.shingles, hashes)
        at, index = at[hit], index[hit]
        begins = at - self.offsets[index]
        length = int(self.offsets.max()) + 1
        sure = np.flatnonzero(self.single[index])
        offsets, places = self.offsets[index[sure]], at[sure]
        new = np.flatnonzero((np.diff(offsets) < -(length // 2)) | (np.diff(places) > length) | ((np.diff(offsets) <= 0) & (length < 3))) + 1
        cuts = np.searchsorted(at, np.maximum(begins[sure[new]], places[new - 1] + 1))
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(at)]):
            if end > start:
                yield int(at[start]), int(at[end - 1]), len(np.unique(index[start:end]))


def look_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``keys``, and whether it does."""
    index = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return index, keys[index] == values


def spaced(words: list[bytes]) -> bytes:
    return b" %s " % b" ".join(words)


class NoticeFinder:
    """Templates grouped by length; each group has windows of twice its templates' length."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], bands: int, containment: float):
        self.hash, self.containment = ShingleHasher(), containment
        self.factors, self.offsets = hash_family(bands, seed=11)
        self.groups: dict[int, list[Notice]] = defaultdict(list)
        #: Notices too short for a shingle are one shorter shingle each: licences by hash, by number of words.
        self.short: dict[int, dict[int, str]] = defaultdict(dict)
        for name, texts in notices.items():
            for text in texts:
                words = words_of(text.encode())
                shingles, offsets, counts = np.unique(self.hash(words), return_index=True, return_counts=True)
                if 0 < len(words) < SHINGLE:
                    self.short[len(words)][int(shingles[0])] = name
                    continue
                telling = [spaced(words_of(part.encode())) for part in re.findall(r"{(.*?)}", text)]
                if len(shingles):
                    self.groups[1 << (int(counts.sum()) - 1).bit_length()].append(Notice(name, telling, shingles, offsets, counts == 1))
        self.hashers = {size: ShingleHasher(size) for size in self.short}
        self.notices = [notice for group in self.groups.values() for notice in group]
        self.known, index = np.unique(np.concatenate([np.zeros(0, np.uint64), *(n.shingles for n in self.notices)]), return_inverse=True)
        #: By known shingle: the numbers of the notices that have it.
        owner = np.repeat(np.arange(len(self.notices)), [len(n.shingles) for n in self.notices])
        self.owners = np.split(owner[np.argsort(index, kind="stable")], np.cumsum(np.bincount(index))[:-1]) if len(index) else []
        self.needed = np.array([containment * len(n.shingles) for n in self.notices])
        #: By group and band: the least hashes of the group's templates.
        self.wanted = {step: [np.unique(x) for x in np.stack([self._least(n.shingles) for n in group], axis=1)] for step, group in self.groups.items()}

    def _least(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles.astype(np.uint32)[:, None] * self.factors + self.offsets).min(axis=0)

    def find(self, documents: list[list[bytes]]) -> list[list[tuple[int, str, float]]]:
        """``(first word, licence, containment)`` of every notice in each document."""
        hashes = [self.hash(words) for words in documents]
        found: list[list[Match]] = [[] for _ in documents]
        for document in self._candidates(hashes):
            index, hit = look_up(self.known, hashes[document])
            at = np.flatnonzero(hit)
            if not len(at):
                continue
            shared = np.bincount(np.concatenate([self.owners[i] for i in np.unique(index[at])]), minlength=len(self.notices))
            for notice in (self.notices[i] for i in np.flatnonzero(shared >= self.needed)):
                for first, last, count in notice.copies(at, hashes[document][at]):
                    if count >= self.containment * len(notice.shingles):
                        words = spaced(documents[document][first : last + SHINGLE])
                        if all(x in words for x in notice.telling):
                            found[document].append(Match(first, last + SHINGLE, notice.name, count, count / len(notice.shingles)))
        for size, names in self.short.items():
            hashes = [self.hashers[size](words) for words in documents]
            ends = np.cumsum([len(h) for h in hashes])
            flat = np.concatenate([*hashes, np.zeros(0, np.uint64)])
            for place in np.flatnonzero(np.isin(flat, np.array(list(names), np.uint64))).tolist():
                document = int(np.searchsorted(ends, place, "right"))
                first = place - int(ends[document]) + len(hashes[document])
                found[document].append(Match(first, first + size, names[int(flat[place])], 1, 1.0))
        return [self._best(own) for own in found]

    def _candidates(self, hashes: list[np.ndarray]) -> list[int]:
        """The documents with a window that agrees with a template in any band."""
        flat = np.concatenate([*hashes, np.zeros(0, np.uint64)]).astype(np.uint32)
        if not len(flat) or not self.groups:
            return []
        ends = np.cumsum([len(h) for h in hashes])
        longest = max(self.groups)
        padded = np.concatenate([flat, np.repeat(flat[-1:], -len(flat) % longest + longest)])
        found: set[int] = set()
        for band, (factor, offset) in enumerate(zip(self.factors, self.offsets, strict=True)):
            least = padded * factor + offset
            for step in (1 << k for k in range(longest.bit_length())):
                if step > 1:
                    least = np.minimum(least[::2], least[1::2])
                if step in self.groups:
                    window, wanted = np.minimum(least[:-1], least[1:]), self.wanted[step][band]
                    maybe = np.zeros(1 << 16, bool)
                    maybe[wanted.astype(np.uint16)] = True
                    likely = np.flatnonzero(maybe[window.astype(np.uint16)])
                    start = likely[look_up(wanted, window[likely])[1]] * step
                    first, last = np.searchsorted(ends, [start, np.minimum(start + 2 * step, len(flat)) - 1], "right")
                    found.update(*map(range, first.tolist(), (last + 1).tolist()))
        return sorted(found)

    @staticmethod
    def _best(found: list[Match]) -> list[tuple[int, str, float]]:
        """Matches in order; of those that overlap, the one with most of its template's shingles, then the one with most words."""
        taken = np.zeros(max((m.end for m in found), default=0), bool)
        kept = []
        for match in sorted(found, key=lambda m: (-m.size, m.first - m.end, -m.share, m)):
            if not taken[match.first : match.end].any():
                taken[match.first : match.end] = True
                kept.append((match.first, match.name, match.share))
        return sorted(kept)


def find_notices(documents: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, keep: list[str] | None = None, bands: int = BANDS, containment: float = CONTAINMENT) -> DataFrame:
    """Appends the licence notices of each text, in order: ``licenses``, ``first_words`` and ``containments``.

    Words are compared without case or punctuation, in shingles of five, or of
    all words of a shorter notice. Null
    and empty texts have no notices.
    """
    shared = documents.sparkSession.sparkContext.broadcast(NoticeFinder(notices, bands, containment))

    def prepare():
        def compute(texts: list[bytes]) -> list:
            found = shared.value.find([words_of(text) for text in texts])
            counts = np.fromiter(map(len, found), np.int64, len(found))
            flat = [x for own in found for x in own]
            return [list_array([x[i] for x in flat], counts, kind) for i, kind in ((1, pa.string()), (0, pa.int32()), (2, pa.float64()))]

        return compute

    return map_texts(documents, prepare, "licenses array<string>, first_words array<int>, containments array<double>", keep)
