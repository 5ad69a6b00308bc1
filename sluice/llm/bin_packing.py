"""How many pieces of which length share a sequence.

The lengths are integers up to the capacity, so any number of pieces is described by one
histogram of at most ``capacity`` counts. A pattern says how many pieces of each length fill
one sequence. The linear program over patterns (cover every length as often as it occurs with
as few sequences as possible) is solved by multiplicative weights: lengths that are still
uncovered gain value, and a knapsack by dynamic programming finds the most valuable pattern.
The solution is rounded down to whole sequences; best fit packs what rounding leaves.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[tuple[int, int], ...]


def best_pattern(value: np.ndarray) -> Pattern:
    """The most valuable multiset of lengths within the capacity; ``value[l]`` belongs to length ``l``."""
    capacity = len(value) - 1
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = best[room - 1::-1] + value[1:room + 1] if room > 1 else best[:1] + value[1:2]
        last[room] = options.argmax() + 1
        best[room] = options[last[room] - 1]
    found: Counter[int] = Counter()
    room = capacity
    while room:
        if value[last[room]] > 0:
            found[int(last[room])] += 1
        room -= last[room]
    return tuple(sorted(found.items(), reverse=True))


def fractional_patterns(counts: np.ndarray, rounds: int, step: float) -> dict[Pattern, float]:
    """Patterns with their fractional number of sequences, scaled to hold all tokens."""
    lengths = np.arange(len(counts))
    wanted = np.maximum(counts, 1)
    weight = (counts > 0).astype(float)
    used: dict[Pattern, float] = defaultdict(float)
    for _ in range(rounds):
        pattern = best_pattern(weight / wanted * (counts > 0))
        if not pattern:
            break
        size, times = np.array(pattern).T
        amount = step * (counts[size] / times).min()
        used[pattern] += amount
        weight[size] *= np.exp(-amount * times / counts[size])
        weight /= weight.max()
    held = sum(amount * sum(size * times for size, times in pattern) for pattern, amount in used.items())
    scale = (counts * lengths).sum() / held if held else 0.0
    return {pattern: amount * scale for pattern, amount in used.items()}


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences move together."""
    capacity = len(counts) - 1
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, content: tuple[int, ...], number: int) -> None:
        if not open_bins[room]:
            bisect.insort(rooms, room)
        open_bins[room].append((content, number))

    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            at = bisect.bisect_left(rooms, size)
            if at == len(rooms):
                each = min(left, capacity // size)
                put(capacity - each * size, (size,) * each, left // each)
                left %= each
                continue
            room = rooms[at]
            content, number = open_bins[room].pop()
            if not open_bins[room]:
                rooms.pop(at)
            moved = min(number, left)
            if number > moved:
                put(room, content, number - moved)
            put(room - size, (*content, size), moved)
            left -= moved
    return [(tuple(sorted(Counter(content).items(), reverse=True)), number)
            for bins in open_bins.values() for content, number in bins]


def plan(counts: np.ndarray, rounds: int = 300, step: float = 0.5) -> list[tuple[Pattern, int]]:
    """Whole numbers of sequences for each pattern that together hold exactly ``counts[l]`` pieces of length ``l``."""
    left = np.asarray(counts, np.int64).copy()
    full = len(left) - 1
    result: list[tuple[Pattern, int]] = [(((full, 1),), int(left[full]))] if left[full] else []
    left[full] = 0
    for pattern, amount in sorted(fractional_patterns(left, rounds, step).items(), key=lambda x: -x[1]):
        size, times = np.array(pattern).T
        number = min(int(amount), int((left[size] // times).min()))
        if number:
            left[size] -= number * times
            result.append((pattern, number))
    return result + best_fit(left)
