"""Suffix arrays by linear grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller than all its own
suffixes. Groups are handled from the greatest down. For each suffix of a group the nearest smaller
suffix before it is noted; as greater suffixes have left the chain of positions by then, it is the
next position on the left outside the group. Those suffixes grow by the group's prefix, so they
split off their own groups, just above what stays there. One pass over the finished groups then
puts every suffix in its place: the suffix before one just placed comes next in its own group, and
so do the noted ones before it. No names are assigned again and nothing is sorted twice.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes in ascending order; a shorter suffix comes before its extensions."""
    n = len(text)
    letters = np.frombuffer(text, np.uint8)
    order = np.argsort(letters, kind="stable")
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(letters[order].astype(np.int16)) != 0])) if n else order
    sizes = np.diff(np.append(firsts, n))
    group = np.zeros(n, np.int64)
    group[order] = np.repeat(firsts, sizes)
    place = np.zeros(n, np.int64)
    place[order] = np.arange(n)
    stops = np.zeros(n + 1, np.int64)
    stops[firsts] = firsts + sizes
    # ``group[i]`` is where the group of suffix i starts in ``order``, ``stop[g]`` is where group g ends.
    order, group, place, stop = order.tolist(), group.tolist(), place.tolist(), stops.tolist()
    left, right = list(range(-1, n)), list(range(1, n + 2))
    smaller = [-1] * n

    top = n
    while top:
        first = group[order[top - 1]]
        members = order[first:top] if top - first == 1 else sorted(order[first:top])
        top = first
        hits = []
        tail = run = -1
        before = -2
        for i in members:
            if left[i] == tail and run > 0:
                run += 1
            else:
                if run > 0:
                    after = right[tail]
                    left[after] = before
                    if before >= 0:
                        right[before] = after
                        hits.append((run, before))
                before, run = left[i], 1
            smaller[i] = before
            tail = i
        after = right[tail]
        left[after] = before
        if before >= 0:
            right[before] = after
            hits.append((run, before))
        if len(hits) > 1:
            hits.sort(reverse=True)

        # Suffixes followed by more copies of the prefix go further up.
        ends: dict[int, int] = {}
        parts: dict[tuple[int, int], list[int]] = {}
        for run, i in hits:
            old = group[i]
            slot = ends.get(old, stop[old]) - 1
            ends[old] = slot
            other, at = order[slot], place[i]
            order[at], place[other] = other, at
            order[slot], place[i] = i, slot
            parts.setdefault((old, run), []).append(i)
        for old, end in ends.items():
            stop[old] = end
        for moved in parts.values():
            start = place[moved[-1]]
            for i in moved:
                group[i] = start
            stop[start] = start + len(moved)

    result = [-1] * n
    free = list(range(n))
    placed = bytearray(n)
    i = n - 1
    for k in range(-1, n):
        if k >= 0:
            i = result[k] - 1
        while i >= 0 and not placed[i]:
            slot = free[group[i]]
            free[group[i]] = slot + 1
            result[slot] = i
            placed[i] = 1
            i = smaller[i]
    return result
