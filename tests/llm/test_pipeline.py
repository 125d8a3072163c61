"""All stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path, tokenizers_dir):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("aeioubdgklmnrst") for _ in range(pick.randint(3, 9)))
    text = lambda n=60: " ".join(word() for _ in range(n))
    clean = [text() for _ in range(60)]
    toxic = [f"{text(20)} zqvxking {text(20)}" for _ in range(60)]  # a made-up insult
    rows = [(i, t, "s1", "x") for i, t in enumerate(clean)] + [(100 + i, t, "s1", "x") for i, t in enumerate(toxic)]
    rows += [(3, text(), "s2", None), (4, text(), None, "x"), (300, clean[5], "s1", "x"), (301, clean[6] + " more", "s2", "x")]  # repeated ids, copies
    rows += [(400, None, "s1", "x"), (401, "", "s2", "x"), (402, f"{text()} password = Xk29fLq81mZp", "s2", "x")]  # a made-up credential
    documents = spark.createDataFrame([(i, t, "en", s, len(t or ""), extra) for i, t, s, extra in rows], "doc_id long, text string, lang string, source string, n_chars int, target string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in (*range(60), *range(100, 160))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
        if name != "pieces":
            assert docs.columns == documents.columns
    found = {name: sorted((r.doc_id, r.text) for r in rows if r.text) for name, rows in kept.items() if name != "pieces"}
    everything = sorted((i, t) for i, t, *_ in rows if t)
    assert found["toxicity"] == [(i, t) for i, t in everything if not 100 <= i < 160]
    unique = {t.removesuffix(" more") for _, t in found["near_duplicates"]}
    assert len(found["near_duplicates"]) == len(found["toxicity"]) - 2 and len(unique) == len(found["near_duplicates"])
    assert [i for i, _ in found["near_duplicates"]].count(3) == 2
    assert len(found["secrets"]) == len(found["near_duplicates"]) and not any("Xk29fLq81mZp" in t for _, t in found["secrets"])
    words = lambda rows: sum(len(t.split()) for _, t in rows)
    assert abs(words(found["mixing"]) - words(found["secrets"])) <= 3
    assert len(kept["pieces"]) == len(kept["mixing"]) and all(r.n_pieces == len(r.piece_ids) > 0 for r in kept["pieces"])
