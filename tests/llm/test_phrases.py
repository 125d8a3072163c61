"""Phrase mining against counting by hand."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from formline.llm import phrases as mining


def _by_hand(rows: list[tuple], least: int, longest: int) -> set[tuple]:
    pieces = defaultdict(list)
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", low)]
    out = set()
    for lang, found in pieces.items():
        f = Counter(tuple(p[i : i + n]) for p in found for n in range(1, longest + 1) for i in range(len(p) - n + 1))
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p in candidates:
            a = f[p]
            if any(100 * f[q] >= 50 * a for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(len(p) for p in found)
        out |= {(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept), 1)}
    return out


def _rows() -> list[tuple]:
    pick = random.Random(3)
    words = ["one", "Two", "drei", "é", " ", "a-b", "it's"]
    text = lambda: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t ", ", ", "\n", ""]) for _ in range(pick.randint(0, 40)))
    rows = [(pick.choice(["en", "en", "und", None]), text()) for _ in range(200)]
    return [*rows, *rows[:20], ("en", None), ("fr", ""), ("en", " ,. "), ("en", "one two drei " * 4000)]


@pytest.mark.parametrize("longest", [3, 4])
def test_equals_counting_by_hand(spark, longest, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_BYTES", 1500)  # several shards for each language
    rows = _rows()
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = mining.phrases(frame, longest=longest)
    assert {tuple(r) for r in found.collect()} == _by_hand(rows, 10, longest)


def test_intervals_of_both_orders_agree():
    index = mining.indexed(pa.array([text or "" for _, text in _rows()[:60]]), longest=4)
    phrases = mining.single_words(index)
    for left in (True, False, True):
        phrases = mining.extended(index, phrases, left)
        for around, start, outer in ((index.before, phrases.front, True), (index.after, phrases.back, False)):
            again = mining.extended(index, phrases, outer)
            assert again.count.sum() <= phrases.count.sum() and len(around) >= int((start + phrases.count).max())


def test_empty_table(spark):
    assert mining.phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
