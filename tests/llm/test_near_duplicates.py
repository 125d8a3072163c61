"""SetSketch groups against all pairs, and the sketches' own promises."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from test_ngram_join import _all_pairs

from formline.llm import near_duplicates, shingles
from formline.llm.near_duplicates import likeliest, sketches, with_groups


@pytest.mark.parametrize("few", [32, 4])
def test_equals_all_pairs(spark, few, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", few)
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    pick = random.Random(8)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  two"), (905, "É x y"), (906, "é x y")]
    for start in range(0, 400, 80):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([30, 60, 150]))]
        for i in range(80):
            edited = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 4, 8])):
                edited[pick.randrange(len(edited))] = f"new{pick.randint(0, 9)}"
            rows.append((start + i, " ".join(edited)))
    found = with_groups(spark.createDataFrame(rows, "id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.n_shingles, r.component) for r in found} == _all_pairs(rows, 4, 80)
    assert all(r.kept == (r.id == r.component) for r in found)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "v w x y z"), (2, "V W X Y Z"), (None, "a b c d e"), (5, "a b c d e")]
    found = with_groups(spark.createDataFrame(rows, "id long, text string")).collect()
    assert sorted((r.id or 0, r.component or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (5, 1, False)]
    assert with_groups(spark.createDataFrame([], "id long, text string")).count() == 0


def test_sketches_merge_and_estimate():
    pick = np.random.default_rng(6)
    for shared, only in ((900, 50), (300, 300), (5, 1), (1, 0)):
        one, other = (np.concatenate((pool, pick.integers(0, 1 << 63, only, dtype=np.uint64))) for pool in [pick.integers(0, 1 << 63, shared, dtype=np.uint64)] * 2)
        union = np.union1d(one, other)
        drawn = sketches(np.concatenate((one, other, union)), np.cumsum([len(one), len(other), len(union)])).astype(int)
        assert (np.maximum(drawn[0], drawn[1]) == drawn[2]).all()
        larger, smaller = (np.array([side.sum()]) for side in (drawn[0] > drawn[1], drawn[0] < drawn[1]))
        found = likeliest(larger, smaller, np.array([len(one)]), np.array([len(other)]))[0]
        assert abs(found - shared / (shared + 2 * only)) < 0.16


def test_very_long_words(monkeypatch):
    text = "aB" * 100 + " cd " + "é" * 77 + "\n" + "x" * 64
    whole = shingles.word_hashes(np.frombuffer(text.encode(), dtype=np.uint8))
    monkeypatch.setattr(shingles, "PART_BYTES", 16)
    parts = shingles.word_hashes(np.frombuffer(text.encode(), dtype=np.uint8))
    assert len(whole[0]) == 4 and all((a == b).all() for a, b in zip(whole, parts, strict=True))
    assert [len(s) for s in shingles.each_set(pa.array([text, "y" * 99]), 3)] == [2, 1]
