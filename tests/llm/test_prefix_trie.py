"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from formline.llm.prefix_trie import sequences, trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _by_hand(rows: list[tuple]) -> list[tuple]:
    talks: dict[int, list] = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in talks.items()}
    members: dict[tuple, list[int]] = {}
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members.setdefault(talks[conv][:depth], []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in convs if talks[c] == node)
        out.append(
            (
                convs[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(convs),
                sum(n[:-1] == node for n in members if n),
                sum(n not in inner for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def _found(spark, rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(r) for r in trie(sequences(spark.createDataFrame(rows, SCHEMA))).collect()), key=str)


def test_equals_a_trie_built_by_hand(spark):
    pick = random.Random(2)
    # Made-up turns: few different texts, so that many conversations share their beginning.
    rows = [(conv, turn, pick.choice(["user", "assistant"]) if turn > 3 else "user", pick.choice(["é", "bb"])) for conv in range(120) for turn in range(pick.randint(1, 9))]
    rows += [(500, 0, None, None), (501, 0, "", ""), (502, None, "user", "é"), (502, 0, "user", "é"), (503, 0, "user", "é"), (503, 0, "user", "é")]
    assert _found(spark, rows) == _by_hand(rows)


def test_one_very_long_conversation(spark):
    rows = [(7, turn, "user", "x" * (turn % 3)) for turn in range(300)] + [(8, turn, "user", "x" * (turn % 3)) for turn in range(170)]
    assert _found(spark, rows) == _by_hand(rows)


def test_conversations_without_turns_and_empty_table(spark):
    empty = sequences(spark.createDataFrame([], SCHEMA))
    assert trie(empty).count() == 0
    silent = spark.createDataFrame([(4, []), (3, [])], empty.schema)
    row = trie(silent).first()
    assert tuple(row)[:7] == (3, 0, None, 2, 0, 1, 0)
    assert row.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
