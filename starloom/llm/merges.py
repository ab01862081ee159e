"""Byte-pair merges as a search over the pieces that can end at each position.

A sequence of pieces is what merging yields exactly if merging leaves each two
neighbours apart. So the last piece of every prefix of a text is the one piece there that
stands beside the last piece of the shorter prefix before it, and an encoder needs to look
back no further than the longest piece.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence


class Neighbours:
    """Remembers which pieces stay apart when one follows the other.

    `rank` says when two parts merge, lowest first and leftmost among equals, or None.
    `split` cuts a piece into the parts that merging starts with.
    """

    def __init__(self, rank: Callable[[object, object], float | None], split: Callable[[object], list],
                 keep: int = 500_000):
        self.rank, self.split, self.keep = rank, split, keep
        self.known: dict[tuple, bool] = {}
        self.histories: dict[object, list[tuple[float, object, object]] | None] = {}

    def history(self, piece: Sequence) -> list[tuple[float, object, object]] | None:
        """Before each merge inside a piece its rank, and the first and last part; None if parts remain."""
        parts, steps = self.split(piece), []
        while len(parts) > 1:
            best = min(((r, k) for k in range(len(parts) - 1) if (r := self.rank(parts[k], parts[k + 1])) is not None),
                       default=None)
            if best is None:
                return None
            steps.append((best[0], parts[0], parts[-1]))
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [*steps, (math.inf, parts[0], parts[-1])]

    def apart(self, a: Sequence, b: Sequence) -> bool:
        if (found := self.known.get((a, b))) is None:
            if len(self.known) >= self.keep:
                self.known.clear()
                self.histories.clear()
            for piece in (a, b):
                if piece not in self.histories:
                    self.histories[piece] = self.history(piece)
            found = self.known[a, b] = self.stay_apart(self.histories[a], self.histories[b])
        return found

    def stay_apart(self, left: list | None, right: list | None) -> bool:
        """Whether all merges inside two pieces come before any merge across their border."""
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = left[i], right[j]
            across = self.rank(last, first)
            if across is not None and across < left_rank and across <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1
