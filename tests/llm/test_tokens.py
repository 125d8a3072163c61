"""Token counts and piece ids against the libraries that own the tokenizer files."""

from __future__ import annotations

import os
import random

import sentencepiece
from tokenizers import Tokenizer

from formline.llm import pieces, token_counts

#: Made-up texts that mix scripts, white space, contractions and a special string.
ALPHABET = "aabehtinor  \n\t'sS1234é—🙂　中文.,!<"


def _texts(count: int) -> list[str]:
    pick = random.Random(3)
    return ["", " ", "a" * 300, "x<|endoftext|>y", *("".join(pick.choices(ALPHABET, k=pick.randint(1, 40))) for _ in range(count))]


def test_counts_equal_the_library_for_any_chunk_size(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), token_counts.Counter(path)
    for text in _texts(3000):
        expected = len(library.encode(text, add_special_tokens=False))
        assert {own.count(text, size) for size in (1, 3, 7, 1 << 16)} == {expected}, text


def test_pieces_equal_the_library_and_decode_back(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceModel(path)
    texts = _texts(3000)
    ids = own.encode(texts).to_pylist()
    assert ids == library.encode(texts)
    assert [own.decode(i) for i in ids] == texts


def test_null_empty_and_repeated_rows(spark, tokenizers_dir):
    rows = [(1, None, "x"), (2, "", "y"), (3, "ok then", None), (3, "ok then", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, n_chars string")
    counted = token_counts.with_token_counts(texts, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), limit=1)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()) == [
        (1, 0, 0, False), (2, 0, 0, False), (3, 7, 2, True), (3, 7, 2, True)
    ]
    encoded = pieces.with_pieces(texts, os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    assert sorted((r.doc_id, r.decoded) for r in encoded.collect()) == [(1, ""), (2, ""), (3, "ok then"), (3, "ok then")]
    assert encoded.limit(0).count() == 0
