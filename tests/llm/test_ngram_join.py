"""The shingle join against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from formline.llm.ngram_join import bands, segment_keys, with_components


def _set(text: str | None, words: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))) if found else frozenset()


def _all_pairs(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: _set(text, words) for i, text in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    pick = random.Random(5)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  two"), (905, "É x y"), (906, "é x y")]
    for start in range(0, 200, 40):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([8, 40, 150]))]
        for i in range(40):  # more near copies than are paired directly
            edited = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                edited[pick.randrange(len(edited))] = f"new{pick.randint(0, 9)}"
            rows.append((start + i, " ".join(edited)))
    documents = spark.createDataFrame([*rows, rows[-1]], "id long, text string")
    found = with_components(documents, words, percent).collect()
    assert len(found) == len(rows) + 1
    assert {r.id: (r.n_shingles, r.component) for r in found} == _all_pairs(rows, words, percent)


def test_repeated_pairs_are_told_apart(spark):
    # The hashes of these two pairs agree in the sum of their upper bits, and every text comes twice.
    near = lambda name: [" ".join(f"{name}x{i}" for i in range(words)) for words in (12, 13)]
    texts = [*near(21880), *near(113007)] * 2
    documents = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 4), "id long, text string")
    found = {r.id: r.component for r in with_components(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 0, 5: 0, 6: 2, 7: 2}


def test_empty_table(spark):
    assert with_components(spark.createDataFrame([], "id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_segment(percent):
    pick = np.random.default_rng(3)
    starts = bands(percent, 1 << 40)
    for _ in range(3000):
        size = int(pick.integers(1, 400))
        dropped = int(pick.integers(0, size * (100 - percent) // 100 + 1))
        added = (size - dropped) * 100 // percent - size  # as many as the link allows
        hashes = pick.integers(0, 1 << 63, size + max(added, 0), dtype=np.uint64)
        one, other = np.sort(hashes[:size]), np.sort(hashes[dropped:])
        assert np.intersect1d(segment_keys(one, starts, percent), segment_keys(other, starts, percent)).size
