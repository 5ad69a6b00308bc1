"""Suffix arrays by grouping on Lyndon prefixes, for many short strings at once.

The first phase sorts suffixes into groups by their longest Lyndon prefix. Groups are taken from
the largest down; every member points to the nearest earlier suffix of a smaller group, and the
suffixes pointed to move up within their own group by how often they were hit. The second phase
reads the suffixes in rising order and puts each one's predecessors, along the same pointers, at
the front of what is left of their groups. Neither phase renames or recurses, so the work is
linear. All strings advance together, one group or one suffix each per step, as numpy operations.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``size`` numbers from each start, in one array."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The suffixes of each string in order, as positions in ``symbols``.

    String ``s`` is ``symbols[offsets[s]:offsets[s + 1]]``. It must start with a guard cell,
    which is no part of it, and end with a symbol smaller than all its others. Guard cells stay
    in the result as they are.
    """
    count = len(symbols)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    guards = offsets[:-1]
    key = symbols.astype(np.int64) + 1
    key[guards] = 0
    key += owner * (int(key.max()) + 1)
    order = np.argsort(key, kind="stable")
    first = np.concatenate(([True], np.diff(key[order]) > 0))
    heads = np.flatnonzero(first)
    group, slot = np.empty(count, np.int64), np.empty(count, np.int64)
    sizes, head_at = np.zeros(count, np.int64), np.zeros(count, np.int64)
    sizes[heads] = np.diff(np.append(heads, count))
    head_at[heads + sizes[heads] - 1] = heads
    group[order], slot[order] = heads[np.cumsum(first) - 1], np.arange(count)
    group[guards] = -1
    smaller, hit = np.full(count, -1, np.int64), np.zeros(count, bool)

    now = head_at[offsets[1:] - 1]
    while len(now):
        members, own = order[ranges(now, sizes[now])], np.repeat(now, sizes[now])
        before = members - 1
        todo = np.flatnonzero(group[before] > own)
        while len(todo):
            before[todo] = smaller[before[todo]]
            todo = todo[group[before[todo]] > own[todo]]
        smaller[members] = before
        todo = np.flatnonzero(group[before] == own)
        while len(todo):
            before[todo] = smaller[before[todo]]
            smaller[members[todo]] = before[todo]
            todo = todo[group[before[todo]] == own[todo]]
        moved, hits = np.unique(before[group[before] >= 0], return_counts=True)
        if len(moved):
            old = group[moved]
            sort = np.lexsort((hits, old))
            moved, hits, old = moved[sort], hits[sort], old[sort]
            opens = np.concatenate(([True], np.diff(old) > 0))
            begins = np.flatnonzero(opens)
            number = np.diff(np.append(begins, len(old)))
            base = old[begins] + sizes[old[begins]] - number
            target = ranges(base, number)
            hit[moved] = True
            displaced = order[target]
            displaced = displaced[~hit[displaced]]
            free = slot[moved]
            free = free[free < np.repeat(base, number)]
            order[free], slot[displaced] = displaced, free
            order[target], slot[moved] = moved, target
            hit[moved] = False
            rest = base - old[begins]
            sizes[old[begins]] = rest
            left = rest > 0
            head_at[base[left] - 1] = old[begins][left]
            cuts = np.flatnonzero(opens | np.concatenate(([True], np.diff(hits) > 0)))
            length = np.diff(np.append(cuts, len(old)))
            sizes[target[cuts]] = length
            head_at[target[cuts] + length - 1] = target[cuts]
            group[moved] = np.repeat(target[cuts], length)
        below = now - 1
        now = head_at[below[group[order[below]] >= 0]]

    result = order.copy()
    front, placed = np.arange(count), np.zeros(count, bool)
    placed[guards] = True
    at, ends = guards + 1, offsets[1:]
    result[at] = ends - 1
    placed[ends - 1] = True
    while len(at):
        suffix = result[at] - 1
        suffix = suffix[~placed[suffix]]
        while len(suffix):
            place = group[suffix]
            result[front[place]] = suffix
            front[place] += 1
            placed[suffix] = True
            suffix = smaller[suffix]
            suffix = suffix[~placed[suffix]]
        at = at + 1
        going = at < ends
        at, ends = at[going], ends[going]
    return result
