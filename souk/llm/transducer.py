"""A minimal acyclic transducer: a sorted word list that answers with a word's place in the list.

Words share their beginnings and their endings: nodes from which the same endings lead on are one node. Every
arc carries the number of words that sort before those behind it, so the sum along a word's path is its place.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """Arcs as sorted arrays: node and byte, the node they lead to, and how many words they pass over."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, passed: np.ndarray, final: np.ndarray):
        self.arcs, self.targets, self.passed, self.final = arcs, targets, passed, final

    @classmethod
    def of(cls, words: Iterable[bytes]) -> "Transducer":
        """Build from distinct words in ascending order, one word at a time.

        Only the nodes along the latest word can still change. Once a word branches off, the nodes behind the
        branch are final, and each is replaced by an equal earlier one if there is any.
        """
        known, counts, path, last = {}, [], [(False, [])], b""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], number((final, tuple(arcs)))))

        def number(node: tuple) -> int:
            if node not in known:
                known[node] = len(known)
                counts.append(node[0] + sum(counts[target] for _, target in node[1]))
            return known[node]

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(shared)
            path.extend((False, []) for _ in range(len(word) - shared))
            path[-1] = (True, path[-1][1])
            last = word
        settle(0)
        number((path[0][0], tuple(path[0][1])))  # the start is the last node
        arcs, targets, passed = [], [], []
        for node, (final, leaving) in enumerate(known):
            before = int(final)
            for byte, target in leaving:
                arcs.append(node << 8 | byte)
                targets.append(target)
                passed.append(before)
                before += counts[target]
        return cls(np.array(arcs, np.int64), np.array(targets, np.int64), np.array(passed, np.int64),
                   np.array([final for final, _ in known], bool))

    def to_bytes(self) -> list[bytes]:
        return [self.arcs.tobytes(), self.targets.tobytes(), self.passed.tobytes(), self.final.tobytes()]

    @classmethod
    def from_bytes(cls, arcs: bytes, targets: bytes, passed: bytes, final: bytes) -> "Transducer":
        return cls(*(np.frombuffer(part, np.int64) for part in (arcs, targets, passed)), np.frombuffer(final, bool))

    def places(self, letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word in the list, from 0, or -1 if it is not there.

        ``letters`` holds the words' bytes one after another; word i ends before ``ends[i]``. All words advance
        together, byte by byte, and leave as soon as no arc leads on.
        """
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        place = np.full(len(ends), -1, np.int64)
        left, node, sums = np.arange(len(ends)), np.full(len(ends), len(self.final) - 1), np.zeros(len(ends), np.int64)
        at = starts.copy()
        while len(left):
            over = at == ends[left]
            place[left[over]] = np.where(self.final[node[over]], sums[over], -1)
            left, node, sums, at = left[~over], node[~over], sums[~over], at[~over]
            if not len(left) or not len(self.arcs):
                break
            wanted = node << 8 | letters[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            leads = self.arcs[arc] == wanted
            left, at, arc = left[leads], at[leads] + 1, arc[leads]
            node, sums = self.targets[arc], sums[leads] + self.passed[arc]
        return place
