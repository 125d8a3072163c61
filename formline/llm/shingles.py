"""Hashed word shingles of texts, computed over the bytes of a whole Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; a longer text is read in parts cut between words.
PART_BYTES = 1 << 19

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate(([np.uint64(1)], np.full(count - 1, base, dtype=np.uint64))), dtype=np.uint64)


_FORTH, _BACK = _powers(_FACTOR, PART_BYTES + 1), _powers(_INVERSE, PART_BYTES + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xA24BAED4963EE407)
        return values ^ (values >> np.uint64(32))


def _part_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in bytes that begin and end between words."""
    white = _WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[_UPPER[data]] * _FORTH[: len(data)], dtype=np.uint64)))
        return starts, mixed((sums[ends] - sums[starts]) * _BACK[starts] + (ends - starts).astype(np.uint64))


def _long_word(data: np.ndarray) -> tuple[int, np.ndarray]:
    """Length and hash of the word that ``data`` begins with, read in parts."""
    length, total = 0, np.uint64(0)
    while length < len(data):
        part = data[length : length + PART_BYTES]
        white = np.flatnonzero(_WHITE[part])
        letters = part[: white[0]] if len(white) else part
        with np.errstate(over="ignore"):
            total += np.sum(_CODES[_UPPER[letters]] * _FORTH[: len(letters)], dtype=np.uint64) * np.uint64(pow(int(_FACTOR), length, 1 << 64))
        length += len(letters)
        if len(white):
            break
    with np.errstate(over="ignore"):
        return length, mixed(np.array([total], dtype=np.uint64) + np.uint64(length))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a buffer of UTF-8 text; A-Z count as a-z."""
    found, start = [], 0
    while start < len(data):
        end = min(start + PART_BYTES, len(data))
        if end < len(data):
            white = np.flatnonzero(_WHITE[data[start:end]])
            if not len(white):
                length, value = _long_word(data[start:])
                found.append((np.array([start]), value))
                start += length
                continue
            end = start + int(white[-1]) + 1
        places, hashes = _part_words(data[start:end])
        found.append((places + start, hashes))
        start = end
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate([p for p, _ in found]), np.concatenate([h for _, h in found])


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, as one array with each text's end.

    A text with fewer words than a shingle has its whole sequence as one; a text
    without words, or null, has none.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    # Texts are set apart by a space, since one may end where the next begins in a word.
    lengths = np.diff(offsets)
    apart = np.full(int(lengths.sum()) + len(texts), 0x20, dtype=np.uint8)
    owner_start = np.concatenate(([0], np.cumsum(lengths + 1)))
    for at, start, end in zip(owner_start, offsets[:-1], offsets[1:], strict=False):
        apart[at : at + end - start] = held[start:end]
    starts, hashes = word_hashes(apart)
    first = np.searchsorted(starts, owner_start)
    counts = np.diff(first)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), made)
    ends = np.cumsum(made)
    begin = np.arange(int(made.sum())) - np.repeat(ends - made, made) + np.repeat(first[:-1], made)
    total = np.zeros(len(begin), dtype=np.uint64)
    last = first[owner + 1]
    padded = np.concatenate((hashes, np.zeros(words, dtype=np.uint64)))
    with np.errstate(over="ignore"):
        for k in range(words):
            total = total * _FACTOR + np.where(begin + k < last, padded[begin + k], np.uint64(k + 1))
    total = mixed(total)
    order = np.lexsort((total, owner))
    owner, total = owner[order], total[order]
    fresh = np.ones(len(total), dtype=bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[fresh], np.cumsum(np.bincount(owner[fresh], minlength=len(texts)))


def each_part(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in turn, about PART_BYTES of them at a time."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + PART_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def each_set(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text in turn."""
    for part in each_part(texts):
        hashes, ends = shingle_sets(part, words)
        start = 0
        for end in ends.tolist():
            yield hashes[start:end]
            start = end
