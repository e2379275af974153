"""A double-array trie over byte strings, walked for many strings at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


class DoubleArrayTrie:
    """Maps byte strings (without NUL) to their place in ``pieces``.

    The child of node ``n`` on byte ``b`` sits at ``base[n] + b`` and is real
    when ``check`` there names ``n``. ``value`` holds the piece that ends at a
    node, or -1.
    """

    def __init__(self, pieces: Sequence[bytes]):
        children: list[dict[int, int]] = [{}]
        ends: list[int] = [-1]
        for number, piece in enumerate(pieces):
            if not piece or 0 in piece:
                raise ValueError("pieces must be non-empty and hold no NUL byte")
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number

        size = 4 * len(children) + 4096
        taken = bytearray(size)
        base, check, value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        taken[0] = 1
        value[0] = -1
        begin = 1
        queue = [(0, 0)]
        for node, slot in queue:
            labels = sorted(children[node])
            if not labels:
                continue
            spot, tries = taken.find(0, max(begin, labels[0])), 0
            while any(taken[spot - labels[0] + b] for b in labels):
                spot, tries = taken.find(0, spot + 1), tries + 1
            if tries > 50:  # what lies before is nearly full: later nodes start behind it
                begin = spot
            at = spot - labels[0]
            if at + 512 > size:
                raise MemoryError("the double array outgrew its estimate")
            base[slot] = at
            for b in labels:
                taken[at + b] = 1
                check[at + b] = slot
                value[at + b] = ends[children[node][b]]
                queue.append((children[node][b], at + b))
        used = max(slot for _, slot in queue) + 257
        self.base, self.check, self.value = base[:used], check[:used], value[:used]

    def matches(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Every piece that starts at the positions ``at`` of ``data``, shortest first.

        Yields ``(length, index into at, piece)``. ``data`` must hold a NUL
        behind each string, where every walk ends.
        """
        live = np.arange(len(at))
        node = np.zeros(len(at), np.int32)
        length = 0
        while len(live):
            child = self.base[node] + data[at[live] + length]
            real = self.check[child] == node
            live, node = live[real], child[real]
            length += 1
            piece = self.value[node]
            ended = piece >= 0
            if ended.any():
                yield length, live[ended], piece[ended]
