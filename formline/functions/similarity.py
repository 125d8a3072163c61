"""The most similar of many keys, for many keys at once, without aligning every pair.

An alignment of two keys cannot be longer than the number of characters they
have in common, counted with multiplicity. Every character occurrence of a key
(the first ``a``, the second ``a``, ...) sets one of 64 bits. A bit that only one
of two keys has stands for at least one character that the other lacks, which
bounds their similarity from above by one bit operation per pair. Only pairs
whose bound reaches the best similarity found so far are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from formline.functions.text import MAX_MASK_LEN, lcs_lengths

#: Rounding room of the bounds, which are single-precision.
SLACK = 1e-3
#: Pairs aligned at once.
BATCH = 128


def _bits(codes: np.ndarray, owners: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64 bits per key, set by its character occurrences; frequent ones share no bit."""
    order = np.lexsort((codes, owners))
    codes, owners = codes[order], owners[order]
    at = np.arange(len(codes))
    first = np.ones(len(codes), dtype=bool)
    first[1:] = (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    _, token, counts = np.unique(codes * (occurrence.max() + 1) + occurrence, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.uint64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return np.bitwise_or.reduceat(np.left_shift(np.uint64(1), rank[token] % np.uint64(64)), np.cumsum(lengths) - lengths)


def closest_keys(sources: Sequence[str], candidates: Sequence[str], floor: float = 0.0) -> Iterator[tuple[str, str, float]]:
    """Every ``(source, candidate, similarity)`` where the similarity is the source's highest, above 0 and not below ``floor``.

    Keys must not be empty nor hold the character U+0000.
    """
    if not len(sources) or not len(candidates):
        return
    keys = [*candidates, *sources]
    n = len(candidates)
    lengths = np.array([len(key) for key in keys], dtype=np.int64)
    text = np.frombuffer(("\0".join(keys) + "\0").encode("utf-32-le"), dtype=np.uint32)
    alphabet, codes = np.unique(text, return_inverse=True)  # code 0 ends a key
    starts = np.cumsum(lengths + 1) - lengths - 1
    bits = _bits(codes[codes > 0], np.repeat(np.arange(len(keys)), lengths), lengths)
    hidden = (lengths - np.bitwise_count(bits)).astype(np.float32)  # characters that share a bit

    def similarities(source: int, chosen: np.ndarray) -> np.ndarray:
        length = int(lengths[source])
        if length > MAX_MASK_LEN:
            common = lcs_lengths([keys[source]] * len(chosen), [keys[i] for i in chosen])
        else:
            masks = np.zeros(len(alphabet), dtype=np.uint64)
            for i, code in enumerate(codes[starts[source] : starts[source] + length]):
                masks[code] |= np.uint64(1 << i)
            full = np.uint64((1 << length) - 1)
            left = np.full(len(chosen), full)
            begin, size = starts[chosen], lengths[chosen]
            for i in range(int(size.max())):
                hit = left & masks[codes[begin + np.minimum(i, size)]]
                left = ((left + hit) | (left - hit)) & full
            common = length - np.bitwise_count(left).astype(np.int64)
        return 200.0 * common / (length + lengths[chosen])

    scale, scaled = np.empty(0), -1
    for source in n + np.argsort(lengths[n:], kind="stable"):
        if lengths[source] != scaled:
            scaled = lengths[source]
            scale = (200.0 / (scaled + lengths[:n])).astype(np.float32)
        bound = (np.bitwise_count(bits[:n] & bits[source]) + np.minimum(hidden[:n], hidden[source])) * scale
        top = bound.max()
        if top <= 0 or top < floor - SLACK:
            continue
        # The most promising candidates come first: their best similarity rules out most others.
        likely = np.flatnonzero(bound >= top - SLACK)[:BATCH]
        best = max(floor, similarities(source, likely).max())
        chosen = np.flatnonzero(bound >= best - SLACK)
        chosen = chosen[np.argsort(-bound[chosen])]
        found, done = [np.zeros(1)], 0
        while done < len(chosen) and bound[chosen[done]] >= best - SLACK:
            found.append(similarities(source, chosen[done : done + BATCH]))
            best = max(best, found[-1].max())
            done += len(found[-1])
        similarity = np.concatenate(found)[1:]
        best = similarity.max(initial=0.0)
        if best > 0 and best >= floor - 1e-9:
            for i in chosen[:done][similarity == best]:
                yield keys[source], keys[i], float(best)
