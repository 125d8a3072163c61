"""Name keys and the LCS similarity, checked against a plain dynamic programme."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formline.functions.text import (
    _lcs_dp, char_masks, lcs_bitparallel, lcs_lengths, similarity_ratio, similarity_score, token_sort_key,
    trim_names,
)

ALPHABET = "abcde xyzé-'"


def lcs_textbook(a: str, b: str) -> int:
    """Textbook O(len(a) * len(b)) table."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, ca in enumerate(a, 1):
        for j, cb in enumerate(b, 1):
            table[i][j] = table[i - 1][j - 1] + 1 if ca == cb else max(table[i - 1][j], table[i][j - 1])
    return table[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=70), st.text(alphabet=ALPHABET, max_size=70))
def test_vectorised_lcs_matches_textbook(a, b):
    assert int(lcs_lengths([a], [b])[0]) == lcs_textbook(a, b)
    assert _lcs_dp(a, b) == lcs_textbook(a, b)


def test_lcs_batch_of_mixed_lengths():
    pairs = [("", ""), ("a", ""), ("abc", "abc"), ("dana wlof", "dana wolf"), ("x" * 80, "x" * 75 + "y")]
    got = lcs_lengths([p[0] for p in pairs], [p[1] for p in pairs])
    assert [int(v) for v in got] == [lcs_textbook(a, b) for a, b in pairs]


def test_spark_key_and_similarity(spark):
    # Made-up names for the test.
    rows = [
        ("Dana Wolf", "wolf, DANA"),
        ("Dana Wlof", "Dana Wolf"),
        ("Renée O'Neal-Smith", "smith neal o ren"),
        ("  Ana\tLi ", "li ana"),
        ("", "Ana"),
        ("Zoë Ng", "Zo Ng"),
    ]
    df = spark.createDataFrame(rows, "a string, b string")
    keyed = df.select(
        "a", "b", token_sort_key("a").alias("ka"), token_sort_key("b").alias("kb"),
    ).withColumn("la", F.length("ka")).withColumn("lb", F.length("kb")).withColumn("ma", char_masks("ka"))
    scored = keyed.withColumn("lcs", lcs_bitparallel("ma", "la", "kb")).withColumn(
        "ratio", similarity_ratio("lcs", "la", "lb")
    ).withColumn("score", similarity_score("ratio"))
    got = {(r["a"], r["b"]): r for r in scored.collect()}
    assert got[("Dana Wolf", "wolf, DANA")]["ka"] == "dana wolf"
    assert got[("Dana Wolf", "wolf, DANA")]["score"] == 100
    # LCS ratio, not edit distance: 2 * 8 / 18 = 88.9
    assert got[("Dana Wlof", "Dana Wolf")]["score"] == 89
    # Latin-1 letters vanish rather than fold.
    assert got[("Renée O'Neal-Smith", "smith neal o ren")]["ka"] == "neal o rene smith"
    assert got[("Zoë Ng", "Zo Ng")]["score"] == 100
    assert got[("  Ana\tLi ", "li ana")]["ka"] == "ana li"
    assert got[("", "Ana")]["ratio"] == 0.0
    for (a, b), r in got.items():
        assert r["lcs"] == lcs_textbook(r["ka"], r["kb"])


def test_similarity_is_symmetric(spark):
    names = ["Dana Wolf", "Wolf Dana", "Danielle Wolfe", "Ann Lee", "Lee, Ann-Marie"]
    pairs = [(a, b) for a in names for b in names]
    df = spark.createDataFrame(pairs, "a string, b string")
    k = df.select("a", "b", token_sort_key("a").alias("ka"), token_sort_key("b").alias("kb"))
    k = k.withColumn("la", F.length("ka")).withColumn("lb", F.length("kb")).withColumn("ma", char_masks("ka"))
    k = k.withColumn("ratio", similarity_ratio(lcs_bitparallel("ma", "la", "kb"), "la", "lb"))
    ratio = {(r["a"], r["b"]): r["ratio"] for r in k.collect()}
    for a in names:
        for b in names:
            assert ratio[(a, b)] == ratio[(b, a)]
    assert ratio[("Dana Wolf", "Wolf Dana")] == 100.0


def test_trim_names_strips_unicode_space_only(spark):
    rows = [(" \t Ana  Li \n",), ("Ana",), (None,), (" ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string").select(trim_names("n")).collect()]
    assert got == ["Ana  Li", "Ana", None, ""]
