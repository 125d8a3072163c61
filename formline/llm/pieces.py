"""SentencePiece encoding and decoding of whole texts in numpy batches.

A text's words, each with the spaces before it, are encoded once per batch. All
words of one length advance together: at every position, the substrings that end
there are looked up by hash among the sorted pieces, and the piece kept as
backpointer is the one that merging would leave there. Piece models by merges
have no path scores to compare; the best piece is the only one that may follow
the piece before it, so the maximum runs over that test.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.llm.bpe import KNOWN_PAIRS, Neighbours

SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters that advance together, and bytes of text that are encoded at once.
BATCH_CHARS = 1 << 20
TEXT_BYTES = 1 << 23
#: Odd factor of the rolling hash of characters.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Words with their pieces that a worker keeps before it starts afresh.
KNOWN_WORDS = 1 << 18


class PieceModel:
    """Encodes as the sentencepiece library does with a model trained by merges."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self._bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self._spelling = [bytes((int(p[3:5], 16),)) if model.is_byte(i) else p.encode() for i, p in enumerate(self.pieces)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._ids = {self.pieces[i]: i for i in plain}
        rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        ranked = lambda a, b: rank.get(a + b)
        self._neighbours = Neighbours(ranked, {p: made for p in rank if len(p) > 1 and (made := _last_merge(p, ranked))})
        self._longest = max(map(len, self._ids))
        hashes = np.array([_hash(np.array([[ord(c) for c in p]], dtype=np.uint64))[0] for p in self._ids], dtype=np.uint64)
        order = np.argsort(hashes)
        self._hashes, self._hashed_ids = hashes[order], np.array(list(self._ids.values()), dtype=np.int32)[order]
        assert len(np.unique(hashes)) == len(hashes), "two pieces share a hash"
        self._pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids_of_known, self._ends = np.empty(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and number them after the known ones."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        ids, sizes = [self._ids_of_known], [np.diff(self._ends)]
        for length, alike in by_length.items():
            step = max(1, BATCH_CHARS // length)
            for start in range(0, len(alike), step):
                some = alike[start : start + step]
                self._known.update(zip(some, range(len(self._known), len(self._known) + len(some)), strict=True))
                codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
                for kept, into in zip(self._advance(codes.reshape(len(some), length)), (ids, sizes), strict=True):
                    into.append(kept)
        self._ids_of_known = np.concatenate(ids)
        self._ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))

    def _advance(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, one word after another, and how many each word has."""
        count, length = codes.shape
        # last[:, j] is the piece that ends at j, or minus the character code minus 2 where no piece has the character.
        last = np.full((count, length + 1), -1, dtype=np.int64)
        width = np.zeros((count, length + 1), dtype=np.int32)
        wide = codes.astype(np.uint64)
        for end in range(1, length + 1):
            open_rows = np.arange(count)
            rolling = np.zeros(count, dtype=np.uint64)
            weight = np.uint64(1)
            for back in range(1, min(end, self._longest) + 1):
                with np.errstate(over="ignore"):
                    rolling = rolling + (wide[:, end - back] + np.uint64(1)) * weight
                    weight = weight * MULTIPLIER
                keys = rolling[open_rows]
                at = np.minimum(np.searchsorted(self._hashes, keys), len(self._hashes) - 1)
                hit = self._hashes[at] == keys
                rows, ids = open_rows[hit], self._hashed_ids[at[hit]]
                fits = self._fits(last[rows, end - back], ids)
                last[rows[fits], end], width[rows[fits], end] = ids[fits], back
                open_rows = open_rows[width[open_rows, end] == 0]
                if not len(open_rows):
                    break
            last[open_rows, end], width[open_rows, end] = -2 - wide[open_rows, end - 1].astype(np.int64), 1
        return self._follow_back(last, width)

    def _fits(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        fits = before < 0
        pairs, place = np.unique(before[~fits] * len(self.pieces) + ids[~fits], return_inverse=True)
        pairs = pairs.tolist()
        known = list(map(self._pairs.get, pairs))
        if None in known:
            pieces, size = self.pieces, len(self.pieces)
            if len(self._pairs) > KNOWN_PAIRS:
                self._pairs.clear()
            for i, pair in enumerate(pairs):
                if known[i] is None:
                    known[i] = self._pairs[pair] = self._neighbours.allowed(pieces[pair // size], pieces[pair % size])
        fits[~fits] = np.array(known, dtype=bool)[place]
        return fits

    def _follow_back(self, last: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, length = last.shape[0], last.shape[1] - 1
        ids = np.full((count, length), -1, dtype=np.int64)
        at = np.full(count, length)
        rows = np.arange(count)
        for slot in range(length - 1, -1, -1):
            ids[rows, slot] = last[rows, at[rows]]
            at[rows] -= width[rows, at[rows]]
            rows = rows[at[rows] > 0]
            if not len(rows):
                break
        flat, sizes = ids[ids != -1], (ids != -1).sum(axis=1)
        if (flat < 0).any():
            # Characters without a piece become one piece for each of their bytes.
            spelled = {c: [self._bytes[b] for b in chr(-2 - c).encode("utf-8", "replace")] for c in np.unique(flat[flat < 0]).tolist()}
            many = np.ones(len(flat), dtype=np.int64)
            many[flat < 0] = [len(spelled[c]) for c in flat[flat < 0].tolist()]
            sizes = np.add.reduceat(many, np.cumsum(sizes) - sizes)
            flat = np.array([i for c in flat.tolist() for i in (spelled[c] if c < 0 else (c,))])
        return flat.astype(np.int32), sizes

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Piece ids of whole texts, without begin and end marks; an empty text has none."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        words = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        spoken = [w for text in words for w in text]
        self._learn([w for w in dict.fromkeys(spoken) if w not in self._known])
        numbers = np.fromiter(map(self._known.__getitem__, spoken), dtype=np.int64, count=len(spoken))
        starts, sizes = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids_of_known[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        texts_end = ends[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(pa.array(texts_end, type=pa.int32()), pa.array(ids, type=pa.int32()))

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for; runs of byte pieces are read as UTF-8."""
        pieces = self.pieces
        text = "".join(map(pieces.__getitem__, ids))
        if "<0x" in text:
            text = b"".join(map(self._spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row's characters, as it rolls from the last character back."""
    total, weight = np.zeros(len(codes), dtype=np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for column in range(codes.shape[1] - 1, -1, -1):
            total = total + (codes[:, column] + np.uint64(1)) * weight
            weight = weight * MULTIPLIER
    return total


def _last_merge(piece: str, rank) -> tuple | None:
    """Rank and halves of the merge that completes a piece; None if merges don't lead to it."""
    parts = list(piece)
    while len(parts) > 1:
        ranked = [(r, i) for i in range(len(parts) - 1) if (r := rank(parts[i], parts[i + 1])) is not None]
        if not ranked:
            return None
        best, i = min(ranked)
        if len(parts) == 2:
            return best, parts[0], parts[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return None


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, prepared once in each process."""
    return PieceModel(path)


def with_pieces(texts: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_pieces``, ``piece_ids`` and ``decoded`` to every row.

    ``model`` is the path of a sentencepiece model file trained by merges, which all
    workers can read. Null texts count as empty: no ids, and decoded as empty. Texts
    are encoded whole; decoding gives them back but for a literal ▁, which the
    model reads as a space.
    """
    schema = T.StructType([*texts.schema, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for whole in batches:
            for batch in _slices(whole, text):
                ids = pieces.encode([t or "" for t in batch.column(text).to_pylist()])
                decoded = pa.array([pieces.decode(i) for i in _lists(ids)], type=pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, decoded], [*batch.schema.names, "piece_ids", "decoded"])

    return texts.mapInArrow(encode, schema).withColumn("n_pieces", F.size("piece_ids").cast("long"))


def _lists(ids: pa.ListArray) -> Iterator[list[int]]:
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    return (values[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True))


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold about TEXT_BYTES of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // TEXT_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = with_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "n_pieces", "piece_ids", same.alias("round_trip"))
