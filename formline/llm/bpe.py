"""Byte-pair merging: which tokens an encoding can hold side by side.

An encoding by merges is the only segmentation into tokens in which every two
neighbours, encoded together, stay as they are. The last token of each prefix
of a word is therefore decided by the tokens that end earlier prefixes, which
lets a word be encoded left to right instead of by repeated merging.
"""

from __future__ import annotations

from collections.abc import Callable

#: Pairs remembered by one worker before it starts afresh.
KNOWN_PAIRS = 1 << 18

#: Rank of symbols that no merge makes, and of merges that never happen.
FIRST, NEVER = -1, float("inf")


class Neighbours:
    """Tells for pairs of tokens whether merging them together leaves both whole.

    ``rank`` gives the rank at which two symbols merge, or None. ``made`` gives
    for each merged token its rank and the two symbols that it is merged from.
    """

    def __init__(self, rank: Callable[[object, object], int | None], made: dict):
        self._rank = rank
        self._made = made
        self._known: dict[tuple, bool] = {}

    def allowed(self, left, right) -> bool:
        """Whether ``left + right`` is encoded as exactly these two tokens."""
        pair = (left, right)
        if (known := self._known.get(pair)) is None:
            if len(self._known) >= KNOWN_PAIRS:
                self._known.clear()
            known = self._known[pair] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left, right) -> bool:
        # Go back through the merges that made both tokens, the latest first. At each
        # time the two symbols that touch must not have merged before one of them was used.
        left_used = right_used = NEVER
        while True:
            rank = self._rank(left, right)
            if rank is not None and rank < left_used and rank <= right_used:
                return False
            left_made, right_made = self._made.get(left), self._made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or (left_made is not None and left_made[0] > right_made[0]):
                left_used, left = left_made[0], left_made[2]
            else:
                right_used, right = right_made[0], right_made[1]
