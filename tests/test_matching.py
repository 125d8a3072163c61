"""The pruned top-1 similarity join returns what comparing every pair returns."""

from __future__ import annotations

import random

from formline.operators.matching import ACCEPT_RATIO, best_key_pairs, best_matches

from test_text import lcs_textbook


def _key(name: str) -> str:
    import re

    s = re.sub(r"[\u0080-ÿ]", "", name)
    s = "".join(c if c.isalnum() else " " for c in s)
    return " ".join(sorted(t for t in s.lower().split(" ") if t))


def _ratio(a: str, b: str) -> float:
    ka, kb = _key(a), _key(b)
    if not ka and not kb:
        return 0.0
    return 200.0 * lcs_textbook(ka, kb) / (len(ka) + len(kb))


def _names(seed: int):
    # Made-up names for the test: a roster, and source spellings with typos,
    # swapped order, dropped letters, and names from nowhere.
    rnd = random.Random(seed)
    syll = ["an", "na", "ra", "le", "mi", "ko", "sa", "ti", "vo", "el", "ja", "ne", "zo", "é", "ou"]
    roster = []
    for i in range(60):
        first = "".join(rnd.choice(syll) for _ in range(rnd.randint(1, 3))).capitalize()
        last = "".join(rnd.choice(syll) for _ in range(rnd.randint(1, 4))).capitalize()
        roster.append((f"{first} {last}", 1000 + i))
    roster.append((roster[0][0], 2000))  # a name carried by two ids
    sources = set()
    for name, _ in roster[:40]:
        s = name
        r = rnd.random()
        if r < 0.3 and len(s) > 4:
            i = rnd.randrange(len(s) - 1)
            s = s[:i] + s[i + 1] + s[i] + s[i + 2:]
        elif r < 0.5:
            parts = s.split(" ")
            s = f"{parts[-1].upper()}, {parts[0]}"
        elif r < 0.6:
            s = s.replace("a", "", 1)
        sources.add(s)
    for _ in range(10):
        sources.add("".join(rnd.choice(syll) for _ in range(rnd.randint(1, 5))))
    sources.update({"", "qqq", "Xy"})
    return sorted(sources), roster


def _brute(sources, roster, floor=None):
    out = {}
    for s in sources:
        best = None
        for name, pid in roster:
            key = (-_ratio(s, name), pid, name)
            if best is None or key < best:
                best = key
        if floor is None or -best[0] >= floor:
            out[s] = (best[2], best[1], round(-best[0], 9))
    return out


def _pruned(spark, sources, roster, floor=None):
    src = spark.createDataFrame([(s,) for s in sources], "source_name string")
    cand = spark.createDataFrame(roster, "player_name string, player_id long")
    got = best_matches(src, cand, "source_name", ["player_name", "player_id"], ["player_id", "player_name"],
                       "player_name", floor=floor)
    return {r["source_name"]: (r["player_name"], r["player_id"], round(r["similarity"], 9)) for r in got.collect()}


def test_pruned_equals_all_pairs(spark):
    for seed in (1, 2):
        sources, roster = _names(seed)
        assert _pruned(spark, sources, roster) == _brute(sources, roster)


def test_accept_only_path_equals_all_pairs(spark):
    sources, roster = _names(3)
    assert _pruned(spark, sources, roster, floor=ACCEPT_RATIO) == _brute(sources, roster, floor=ACCEPT_RATIO)


def test_best_pairs_over_many_blocks_equal_all_pairs(spark):
    # Made-up keys of the same few letters, so that every source shares characters with every candidate.
    rnd = random.Random(5)
    keys = ["".join(rnd.choice("abcde ") for _ in range(rnd.randint(3, 70))).strip() or "a" for _ in range(260)]
    sources, candidates = keys[:60], keys[60:]
    src, cand = (spark.createDataFrame([(key,) for key in side], "key string") for side in (sources, candidates))
    pairs = best_key_pairs(src, cand, source_block=25, candidate_block=40)
    got = {(row["skey"], row["ckey"]) for row in pairs.collect()}
    want = set()
    for source in sources:
        ratios = {key: 200.0 * lcs_textbook(source, key) / (len(source) + len(key)) for key in candidates}
        want |= {(source, key) for key, ratio in ratios.items() if ratio == max(ratios.values())}
    assert got == want
