"""A minimal acyclic transducer from words to token ids, kept in one memory-mapped file.

Words share prefixes and suffixes. Each transition carries how many words sort before those behind it, so the
sum along a word's path is the word's rank, which points to its ids.
"""

from __future__ import annotations

import numpy as np


class Lexicon:
    """Looks words up in the file that :func:`compile_lexicon` made; many words advance together, byte by byte."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.int64, "r") if path else np.zeros(4, np.int64)
        edges, states, words = (int(x) for x in data[:3])
        cut = np.cumsum([4, edges, edges, edges, states, words + 1])
        self._keys, self._next, self._skip, self._final, self._at = (data[a:b] for a, b in zip(cut, cut[1:]))
        self._ids = data[cut[-1] :]

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank, or -1 if the lexicon lacks it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rank = np.zeros(len(words), np.int64)
        if not len(self._keys):
            return rank - 1
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, live = np.zeros(len(words), np.int64), np.arange(len(words))
        step = 0
        while len(live):
            done = live[lengths[live] == step]
            rank[done[self._final[state[done]] == 0]] = -1
            live = live[lengths[live] > step]
            key = state[live] * 256 + letters[starts[live] + step]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[edge] == key
            rank[live[~known]] = -1
            live, edge = live[known], edge[known]
            rank[live] += self._skip[edge]
            state[live] = self._next[edge]
            step += 1
        return rank

    def encodings(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids the word of each rank has, and the ids of all of them in a row."""
        if not len(ranks):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, size = self._at[ranks], self._at[ranks + 1] - self._at[ranks]
        return size, self._ids[np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file of a lexicon of these words and their ids.

    Words enter in sorted order; as soon as a branch can't grow any more, each of its states is replaced by an
    equal one seen before.
    """
    words = sorted(entries)
    register: dict[tuple, int] = {}
    nodes: list[tuple[bool, list[tuple[int, int]]]] = []

    def settle(final: bool, out: list[tuple[int, int]]) -> int:
        key = (final, *out)
        if key not in register:
            register[key] = len(nodes)
            nodes.append((final, out))
        return register[key]

    path: list[list] = [[False, []]]  # open states of the last word: is it a word's end, transitions
    last = b""

    def close(keep: int) -> None:
        while len(path) > keep + 1:
            final, out = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, out)))

    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(same)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    close(0)
    root = len(nodes)
    nodes.append((path[0][0], path[0][1]))
    behind = np.zeros(len(nodes), np.int64)  # words accepted from a state; states come after those they lead to
    edges = []
    number = lambda state: 0 if state == root else state + 1
    for state, (final, out) in enumerate(nodes):
        count = int(final)
        for letter, to in out:
            edges.append((number(state) * 256 + letter, number(to), count))
            count += int(behind[to])
        behind[state] = count
    keys, to, skip = np.array(sorted(edges), np.int64).reshape(-1, 3).T
    final = np.array([nodes[root][0], *(f for f, _ in nodes[:root])], np.int64)
    ids = [entries[w] for w in words]
    at = np.cumsum([0, *map(len, ids)])
    head = np.array([len(keys), len(final), len(words), 0], np.int64)
    flat = np.array([i for x in ids for i in x], np.int64)
    return np.concatenate([head, keys, to, skip, final, at, flat]).astype(np.int64).tobytes()
