"""A word lexicon as a minimal acyclic transducer.

Words are byte strings, each with a list of token ids. States with the same
continuations are shared, so common endings are stored once. A word's outputs
are found by its rank: every arc carries the number of words that sort before
the ones behind it, and the sum along a path is the word's position.

The compiled form is one block of bytes (a header and plain arrays), made to
be memory-mapped; lookups walk all asked words at once, one byte per step.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterable, Sequence

import numpy as np

_PARTS = (("keys", np.int64), ("targets", np.int32), ("ranks", np.int32), ("final", np.uint8), ("ends", np.int64), ("ids", np.uint32))


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile words with their token ids; a repeated word keeps its first ids."""
    first: dict[bytes, Sequence[int]] = {}
    for word, ids in entries:
        first.setdefault(word, ids)
    words = sorted(first)
    arcs: list[tuple] = []
    finals: list[int] = []
    known: dict[tuple, int] = {}

    def settled(node: list) -> int:
        """The shared state equal to a finished node; new if there is none yet."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key[1])
            finals.append(node[0])
        return known[key]

    path: list[list] = [[0, []]]  # open states along the last word: final mark, arcs (byte, state)
    last = b""
    for word in [*words, None]:
        common = 0
        if word is not None:
            top = min(len(last), len(word))
            while common < top and last[common] == word[common]:
                common += 1
        while len(path) > common + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], settled(node)))
        if word is None:
            break
        path += [[0, []] for _ in word[common:]]
        path[-1][0] = 1
        last = word
    root = settled(path[0])

    below = np.zeros(len(arcs), np.int64)  # words behind each state; targets always come first
    keys, targets, ranks = [], [], []
    for state, out in enumerate(arcs):
        seen = finals[state]
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            ranks.append(seen)
            seen += int(below[target])
        below[state] = seen
    ids = [first[w] for w in words]
    parts = {
        "keys": keys, "targets": targets, "ranks": ranks, "final": finals,
        "ends": np.cumsum([0, *map(len, ids)]), "ids": [i for x in ids for i in x],
    }
    arrays = [np.asarray(parts[name], kind) for name, kind in _PARTS]
    head = np.array([root, *(len(a) for a in arrays)], np.int64)
    return b"".join(a.tobytes() + bytes(-a.nbytes % 8) for a in (head, *arrays))


class Lexicon:
    """A compiled lexicon, mapped from an unnamed file so that its pages are not private memory."""

    def __init__(self, compiled: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self._root, *sizes = np.frombuffer(self._map, np.int64, len(_PARTS) + 1).tolist()
        at = 8 * (len(_PARTS) + 1)
        for (name, kind), n in zip(_PARTS, sizes, strict=True):
            array = np.frombuffer(self._map, kind, n, at)
            setattr(self, f"_{name}", array)
            at += array.nbytes + -array.nbytes % 8

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's token ids as little-endian 32-bit integers, None if it is not in the lexicon."""
        found: list[bytes | None] = [None] * len(words)
        if not words or not len(self._keys):
            return found
        text = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        at, state, rank, step = np.arange(len(words)), np.full(len(words), self._root), np.zeros(len(words), np.int64), 0
        while len(at):
            over = length[at] == step
            ended = over & (self._final[state] == 1)
            for i, r in zip(at[ended].tolist(), rank[ended].tolist(), strict=True):
                found[i] = self._ids[self._ends[r] : self._ends[r + 1]].tobytes()
            at, state, rank = at[~over], state[~over], rank[~over]
            key = state << 8 | text[start[at] + step]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            on = self._keys[arc] == key
            at, state, rank, step = at[on], self._targets[arc[on]].astype(np.int64), rank[on] + self._ranks[arc[on]], step + 1
        return found
