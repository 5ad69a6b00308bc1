"""A dictionary of frequent words as a minimal acyclic transducer that numpy searches for many words at once.

Words that end alike share their last states. Every arc carries a number, and the numbers along a
word's arcs add up to the word's place in the sorted dictionary, where its token ids are stored.
Arcs lie in one flat table: the arc of a state for a letter is at the state's base plus the letter.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Lexicon:
    """The transducer's tables, all of 32-bit integers; words start in state 0, and the last state has no way out."""

    letters: np.ndarray  # code points in use; letter k + 1 is the k-th
    base: np.ndarray     # of each state
    final: np.ndarray    # 1 where a word may end
    owner: np.ndarray    # state that each arc belongs to, -1 for a gap
    target: np.ndarray   # state that each arc leads to
    output: np.ndarray   # number that each arc adds
    longest: np.ndarray  # letters of the longest word
    first: np.ndarray    # where the ids of each word start, then their total
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """The tables behind one another, after their lengths."""
        tables = astuple(self)
        return b"".join(np.asarray(part, "<i4").tobytes() for part in ([len(t) for t in tables], *tables))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a file of ``to_bytes``, so that all processes of a machine share its pages."""
        flat = np.memmap(path, "<i4", "r")
        count = len(cls.__dataclass_fields__)
        ends = count + np.cumsum(flat[:count])
        return cls(*(np.asarray(flat[a:b]) for a, b in zip([count, *ends[:-1]], ends)))

    def letter_table(self) -> np.ndarray:
        """Letter number of every code point, 0 for those that no word has."""
        table = np.zeros(CODE_POINTS, np.int32)
        table[self.letters] = np.arange(1, len(self.letters) + 1)
        return table

    def find(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place in the dictionary of every word ``letters[start:end]``, -1 for unknown words."""
        longest = int(self.longest[0])
        sizes = np.minimum(ends - starts, longest + 1)
        order = np.argsort(sizes.astype(np.int16), kind="stable")[::-1]
        sizes, at = sizes[order], starts[order]
        running = np.searchsorted(-sizes, -np.arange(longest + 1))  # words that have a letter at each step
        state = np.zeros(len(order), np.int32)
        place = np.zeros(len(order), np.int32)
        state[:running[longest]] = lost = len(self.base) - 1
        for step in range(longest):
            now = state[:running[step]]
            arc = self.base[now] + letters[at[:len(now)] + step]
            place[:len(now)] += self.output[arc]
            state[:len(now)] = np.where(self.owner[arc] == now, self.target[arc], lost)
        found = np.empty(len(order), np.int32)
        found[order] = np.where(self.final[state] > 0, place, -1)
        return found


def minimal_states(words: list[str]) -> list[tuple[bool, tuple[tuple[str, int], ...]]]:
    """States (may end, arcs) of the smallest acyclic automaton for sorted, distinct words; the last one is the start."""
    states: dict[tuple, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]
    last = ""
    for word in [*words, ""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            ends, arcs = path.pop()
            state = states.setdefault((ends, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], state))
        if word:
            path += [(False, []) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
        last = word
    return [*states, (False, tuple(path[0][1]))]


def build(entries: dict[str, list[int]]) -> Lexicon:
    """Compile non-empty words with their token ids."""
    words = sorted(entries)
    states = minimal_states(words)[::-1]
    last = len(states) - 1
    letters = sorted({letter for word in words for letter in word})
    number = {letter: k for k, letter in enumerate(letters, 1)}
    below = [0] * len(states)
    for state in range(last, -1, -1):  # targets were made before, so they have larger numbers here
        ends, arcs = states[state]
        below[state] = ends + sum(below[last - target] for _, target in arcs)

    arcs_of: dict[int, tuple[int, int, int]] = {}
    base = np.zeros(len(states) + 1, np.int32)
    taken, slot, size = bytearray(2 * len(letters) + 2), 0, 0
    for state in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
        ends, arcs = states[state]
        places = sorted(number[letter] for letter, _ in arcs)
        if len(arcs) < size:  # states with as many arcs would fail where earlier ones did
            slot = 0
        size = len(arcs)
        slot = taken.find(0, max(slot, places[0] if places else 0))
        while any(taken[slot - places[0] + place] for place in places):
            slot = taken.find(0, slot + 1)
        base[state] = slot - places[0] if places else 0
        before = int(ends)
        for letter, to in arcs:
            arc = int(base[state]) + number[letter]
            taken[arc] = 1
            arcs_of[arc] = (state, last - to, before)
            before += below[last - to]
        taken.extend(bytes(max(0, slot + 2 * len(letters) + 2 - len(taken))))
    owner, target, output = np.full((3, len(taken)), -1, np.int32)
    filled = np.array(list(arcs_of), np.int64)
    owner[filled], target[filled], output[filled] = np.array(list(arcs_of.values()), np.int32).reshape(-1, 3).T
    first = np.cumsum([0, *(len(entries[word]) for word in words)])
    return Lexicon(np.array([ord(letter) for letter in letters], np.int32), base, np.array([*(ends for ends, _ in states), 0], np.int32),
                   owner, target, output, np.array([max(map(len, words), default=0)], np.int32), first, np.array([i for word in words for i in entries[word]], np.int32))
