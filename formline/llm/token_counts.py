"""Token counts of whole texts by a compiled finite-state byte-pair tokenizer.

The tokenizer's word pattern cuts a text into words, and each word is encoded
on its own. For the words, a deterministic transducer reads bytes and emits on
every transition by how much the number of tokens changes. A state holds what
later tokens can still depend on: the suffixes that may begin a token, and for
each the token that ends before it. States are compiled when a text first needs
them, and a worker process keeps them up to a fixed number.

A long text is read in chunks. A chunk is a map from the text left open before
it to the text left open after it and the tokens emitted; such maps compose
associatively, so chunks are mapped on their own and joined by a prefix scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.bpe import Neighbours

#: How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A word always ends between another character and white space: the first such place, and the last.
BREAK = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
LAST_BREAK = regex.compile(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})")
#: Characters read at once; longer texts are composed from chunks of this size.
CHUNK_CHARS = 1 << 16
#: Words with their counts, and states, that a worker keeps before it lets the older ones go.
KNOWN_WORDS = 1 << 18
KNOWN_STATES = 1 << 17


class Transducer:
    """Counts the tokens of a word by walking states that are compiled on first use."""

    def __init__(self, vocabulary: set[bytes], ranks: dict[tuple[bytes, bytes], int]):
        self._vocabulary = vocabulary
        self._openings = {t[:i] for t in vocabulary for i in range(1, len(t))}
        made = {a + b: (rank, a, b) for (a, b), rank in ranks.items()}
        self._neighbours = Neighbours(lambda a, b: ranks.get((a, b)), made)
        self._forget()

    def _forget(self) -> None:
        # A state lists its open suffixes, longest first: text, token before it, tokens up to there.
        start = ((b"", None, 0),)
        self._states = [start]
        self._ids = {start: 0}
        self._next: list[dict[int, tuple[int, int]]] = [{}]

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self._states) > KNOWN_STATES:
            self._forget()
        state = total = 0
        for byte in word:
            step = self._next[state].get(byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        last, opened = b"", []
        for suffix, before, tokens in self._states[state]:
            text = suffix + bytes((byte,))
            if not last and text in self._vocabulary and (before is None or self._neighbours.allowed(before, text)):
                last, emitted = text, tokens + 1
            if text in self._openings:
                opened.append((text, before, tokens))
        target = (*((text, before, tokens - emitted) for text, before, tokens in opened), (b"", last, 0))
        if target not in self._ids:
            self._ids[target] = len(self._states)
            self._states.append(target)
            self._next.append({})
        step = self._next[state][byte] = (self._ids[target], emitted)
        return step


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the text left open before it.

    ``head`` completes that text and ``tail`` stays open after the chunk, with
    ``tokens`` between them. A chunk in which no word surely ends is all
    ``head``, and its ``tail`` is None.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class Counter:
    """Counts tokens as the tokenizers library does for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        spelled = _byte_spelling()
        to_bytes = lambda token: bytes(spelled[c] for c in token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        ranks = {(to_bytes(a), to_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        vocabulary = {bytes((b,)) for b in range(256)} | {a + b for a, b in ranks}
        self._machine = Transducer(vocabulary, ranks)
        self._known: dict[str, int] = {}
        self._earlier: dict[str, int] = {}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; strings of added tokens count as one each."""
        if self._special is None:
            return self._plain(text, chunk_chars)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(self._plain(part, chunk_chars) for part in parts if part)

    def _plain(self, text: str, chunk_chars: int) -> int:
        if len(text) <= chunk_chars:
            return self._words(text)
        maps = (self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars))
        *_, whole = accumulate(maps, self.compose)
        return self._words(whole.head) + whole.tokens + self._words(whole.tail or "")

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of one chunk, whatever stands before and after it."""
        first = BREAK.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        last = LAST_BREAK.search(chunk).start()
        return ChunkMap(chunk[: first.start()], self._words(chunk[first.start() : last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        if left.tail is None:
            joined = left.head + right.head
            if right.tail is None and not BREAK.search(joined, max(0, len(left.head) - 1)):
                return ChunkMap(joined)
            cut = BREAK.search(joined, max(0, len(left.head) - 1))
            if cut is None:
                return ChunkMap(joined, right.tokens, right.tail)
            if right.tail is None:
                return ChunkMap(joined[: cut.start()], 0, joined[cut.start() :])
            return ChunkMap(joined[: cut.start()], self._words(joined[cut.start() :]) + right.tokens, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.tokens, left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self._words(left.tail + right.head) + right.tokens, right.tail)

    def _words(self, text: str) -> int:
        words = WORDS.findall(text)
        known = self._known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > KNOWN_WORDS:
            self._earlier, self._known = known, {}
            known = self._known
        for word in words:
            if word not in known:
                count = self._earlier.get(word)
                known[word] = self._machine.count(word.encode()) if count is None else count
        return sum(map(known.__getitem__, words))


def _byte_spelling() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def counter(path: str) -> Counter:
    """The counter of a tokenizer file, compiled once in each process."""
    return Counter(path)


def with_token_counts(texts: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row.

    ``tokenizer`` is the path of a byte-level tokenizer file that all workers can
    read. A null text counts as empty: no bytes and no tokens. Other columns,
    also ones of the same names in other frames, are kept; rows are never merged.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer).count
        for batch in batches:
            yield pd.Series([count(value) for value in batch], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = texts.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": tokens(whole)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, for budgets and for finding texts beyond a context window."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_counts(documents, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
