"""Name cleaning and the token-sort similarity used to link players.

The similarity of two names is ``200 * LCS / (len(a) + len(b))`` over their
matching keys, LCS being the longest-common-subsequence length in code points.
LCS is computed JVM-side with the bit-parallel recurrence of Allison and Dix
(1986) and Crochemore et al. (2001): with ``M[c]`` the bit mask of the
positions of character ``c`` in ``a`` and ``V`` starting as ``len(a)``
one-bits, each character ``c`` of ``b`` applies ``U = V & M[c]`` and
``V = ((V + U) | (V - U))`` cut to ``len(a)`` bits; then
``LCS = len(a) - popcount(V)``. A ``BIGINT`` holds keys of up to 62 code
points; pairs where both keys are longer use the classic dynamic programme.

Two forms are provided: :func:`lcs_bitparallel`, a JVM expression for a few
pairs per row, and :func:`lcs_lengths`, the same recurrence with numpy across
many pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Longest key whose positions fit in one signed 64-bit mask with headroom.
MAX_MASK_LEN = 62


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_names(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping everything inside."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def token_sort_key(c: str | Column) -> Column:
    """Order-insensitive matching key of a name.

    Deletes U+0080..U+00FF (accented Latin-1 letters vanish rather than fold),
    turns every other character that is not a letter or digit into a space,
    lower-cases, splits on spaces, sorts the tokens by code point and joins
    them with one space.
    """
    s = F.regexp_replace(_col(c), r"[\x{80}-\x{FF}]", "")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]", " ")
    tokens = F.array_remove(F.split(F.lower(s), " "), "")
    return F.array_join(F.array_sort(tokens), " ")


def char_masks(key: str) -> Column:
    """``map<string,bigint>`` from each character of column ``key`` to its position bits.

    Null when the key is null or longer than :data:`MAX_MASK_LEN`.
    """
    k = f"`{key}`"
    return F.expr(
        f"CASE WHEN length({k}) <= {MAX_MASK_LEN} THEN "
        f"map_from_arrays(array_distinct(slice(split({k}, ''), 1, length({k}))), "
        f"transform(array_distinct(slice(split({k}, ''), 1, length({k}))), x -> "
        f"aggregate(sequence(0, length({k}) - 1), 0L, (acc, i) -> "
        f"acc | if(substring({k}, i + 1, 1) = x, shiftleft(1L, i), 0L)))) END"
    )


def lcs_bitparallel(masks: str, mask_len: str, other: str) -> Column:
    """LCS length of a key (given by its masks and length) and the string ``other``."""
    m, n, b = f"`{masks}`", f"`{mask_len}`", f"`{other}`"
    full = f"(shiftleft(1L, {n}) - 1L)"
    step = (
        f"(((v + (v & coalesce(try_element_at({m}, ch), 0L))) | "
        f"(v - (v & coalesce(try_element_at({m}, ch), 0L)))) & {full})"
    )
    return F.expr(
        f"CASE WHEN {n} = 0 OR length({b}) = 0 THEN 0 ELSE "
        f"{n} - bit_count(aggregate(slice(split({b}, ''), 1, length({b})), {full}, (v, ch) -> {step})) END"
    ).cast("int")


def _lcs_dp(a: str, b: str) -> int:
    if not a or not b:
        return 0
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


@F.pandas_udf(T.IntegerType())
def lcs_long(a: pd.Series, b: pd.Series) -> pd.Series:
    """LCS length for pairs too long for one bit mask (rare; Arrow-batched)."""
    return pd.Series([_lcs_dp(x or "", y or "") for x, y in zip(a, b)], dtype="int32")


_CHUNK = 2048


def _codes(strings: list[str], width: int, pad: int) -> np.ndarray:
    out = np.full((len(strings), max(width, 1)), pad, dtype=np.int32)
    for i, s in enumerate(strings):
        if s:
            cps = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32).astype(np.int32)
            out[i, : len(cps)] = cps
    return out


def _lcs_chunk(a: list[str], b: list[str]) -> np.ndarray:
    """Bit-parallel LCS of aligned pairs, vectorised across pairs; ``a`` is the mask side."""
    la = np.array([len(x) for x in a], dtype=np.int64)
    lb = np.array([len(x) for x in b], dtype=np.int64)
    wa, wb = int(la.max(initial=0)), int(lb.max(initial=0))
    if wa == 0 or wb == 0:
        return np.zeros(len(a), dtype=np.int32)
    ca = _codes(a, wa, -1)
    cb = _codes(b, wb, -2)
    bits = np.left_shift(np.uint64(1), np.arange(wa, dtype=np.uint64))
    # masks[p, j]: positions in a[p] holding the character b[p][j]
    masks = ((ca[:, :, None] == cb[:, None, :]) * bits[None, :, None]).sum(axis=1, dtype=np.uint64)
    full = np.left_shift(np.uint64(1), la.astype(np.uint64)) - np.uint64(1)
    v = full.copy()
    for j in range(wb):
        u = v & masks[:, j]
        step = ((v + u) | (v - u)) & full
        v = np.where(j < lb, step, v)
    return (la - np.bitwise_count(v)).astype(np.int32)


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """LCS lengths of aligned string pairs (code points)."""
    out = np.zeros(len(a), dtype=np.int32)
    short_idx, long_idx = [], []
    for i, (x, y) in enumerate(zip(a, b)):
        x, y = x or "", y or ""
        (short_idx if min(len(x), len(y)) <= MAX_MASK_LEN else long_idx).append(i)
    for start in range(0, len(short_idx), _CHUNK):
        idx = short_idx[start : start + _CHUNK]
        xs, ys = [], []
        for i in idx:
            x, y = a[i] or "", b[i] or ""
            if len(x) > len(y):
                x, y = y, x
            xs.append(x)
            ys.append(y)
        out[idx] = _lcs_chunk(xs, ys)
    for i in long_idx:
        out[i] = _lcs_dp(a[i] or "", b[i] or "")
    return out


def similarity_ratio(lcs: str | Column, len_a: str | Column, len_b: str | Column) -> Column:
    """``200 * LCS / (len_a + len_b)``; 0 when both keys are empty."""
    total = _col(len_a) + _col(len_b)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.lit(200.0) * _col(lcs) / total)


def similarity_score(ratio: str | Column) -> Column:
    """The ratio rounded half to even to an integer score."""
    return F.bround(_col(ratio), 0).cast("int")
