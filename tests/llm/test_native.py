"""Mixing, chat formatting, fingerprints and code search on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from formline.llm import chat, code_search, fingerprints, mixing


def test_mix_meets_every_budget(spark):
    rows = [(i, source, size) for i, (source, size) in enumerate([("a", 10)] * 30 + [("b", 7)] * 20 + [("c", 1)] * 3 + [(None, 5)] * 20 + [("a", 0)])]
    mixed = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows)
    taken = {s: sum(r.taken for r in mixed if r.source == s) for s in ("a", "b", "c", None)}
    targets = {r.source: r.target for r in mixed}
    assert all(taken[s] == int(targets[s]) for s in taken)
    assert abs(sum(targets.values()) - sum(r[2] for r in rows)) < 1e-6
    assert targets["c"] == 9 and all(r.taken <= 3 * r.size for r in mixed)
    assert abs(targets["b"] / targets["a"] - 2) < 1e-9 and targets[None] == targets["a"]
    assert mixing.mixed(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_chat_reads_back(spark):
    # Made-up turns that hold markers, backslashes and nulls.
    turns = [(1, 0, "user", "a\\<|end|>\\\\<\\|<s\\>[\\INST]\\"), (1, 1, "assistant", "</s>[INST] ok"), (2, 0, "assistant", None), (2, 1, None, "x"), (2, 1, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.formatted(frame)
    back = {r.conv_id: r for r in formatted.select("conv_id", "valid", "formatted", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    for conv in (1, 2):
        expected = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [(t.role, t.text) for t in back[conv].turns] == expected
    assert back[1].valid and not back[2].valid
    assert "[INST]" not in back[1].formatted and "</s>" not in back[1].formatted


def test_fingerprints_add_up(spark):
    texts = [("a b c\nd e\nf g h i", "f g h i\na b c\n\nd e", "d e", None, "other words here")]
    columns = spark.createDataFrame(texts, "a string, b string, c string, d string, e string")
    prints = columns.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abcde"))
    a, b, c, d, e = (F.col(name) for name in "abcde")
    text = fingerprints.as_text
    row = prints.select(
        (text(a) == text(b)).alias("order"),
        (text(fingerprints.combined(fingerprints.removed(a, c), c)) == text(a)).alias("back"),
        (text(fingerprints.combined(a, d)) == text(a)).alias("empty"),
        fingerprints.likeness(a, b).alias("same"),
        fingerprints.likeness(a, e).alias("other"),
    ).first()
    assert row.order and row.back and row.empty and row.same == 1.0 and row.other < 0.6


def test_likeness_survives_an_inserted_word(spark):
    pick = np.random.default_rng(4)
    rows = []
    for letters in ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"):
        words = ["".join(pick.choice(list(letters), 5)) for _ in range(400)]
        rows.append((" ".join(words), " ".join([*words[:2], "new", *words[2:]]), " ".join(words[1:])))
    prints = spark.createDataFrame(rows, "a string, b string, c string").select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc"))
    for row in prints.select(*(fingerprints.likeness(F.col("a"), F.col(c)).alias(c) for c in "bc")).collect():
        assert min(row) > 0.8


def test_search_equals_brute_force(spark):
    codes = np.random.default_rng(1).integers(0, 1 << 62, 300).tolist()
    codes[10:40] = [codes[0]] * 30
    rows = [*enumerate(codes), (5, codes[5]), (None, 3), (400, None)]
    frame = spark.createDataFrame(rows, "id long, code long")
    found = code_search.nearest(frame, frame.where("id % 50 = 0"), k=5).collect()
    for query in range(0, 300, 50):
        nearest = sorted(((codes[query] ^ code).bit_count(), i) for i, code in enumerate(codes) if i != query)[:5]
        assert sorted((r.distance, r.id) for r in found if r.query == query) == nearest
    assert not [r for r in found if r.query == 400]
