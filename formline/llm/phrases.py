"""Phrases whose words stand together more often than their frequencies suggest.

Texts are cut into shards, and each shard gets a bidirectional FM-index over word
numbers: the words before all positions in the order of what follows them, and the
words after all positions in the order of what precedes them. A phrase is an
interval in either order, and the words in its interval are its extensions, each
with its count. The order looks only as deep as the longest phrase needs.

Phrases grow one word at a time over all shards, and the counts of their hashes are
summed across shards. A phrase is no more frequent than its parts, so a shard extends
a phrase only where both parts of the result reached the least count everywhere. It
looks them up in a bit table of fixed size that is made from the previous length. A
last pass spells out and counts the phrases in the tables, so that most rare ones never
travel as text. Phrases that collide in a hash or table cost time and drop nothing.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.llm import bit_table
from formline.llm.shingles import mixed, word_hashes
from formline.session import checkpointed, fresh_path

#: Words in the longest phrase.
LONGEST = 3
#: Occurrences that a phrase needs within its language.
LEAST = 10
#: A phrase is dropped if a longer one has at least this share of its occurrences, in per cent.
INSIDE = 50
#: Phrases that a language's report lists.
TOP = 2000
#: Text that one shard holds, in bytes; a longer text is a shard of its own.
SHARD_BYTES = 1 << 20
#: Shards that a task reads and hands over at once, and bytes of them that are stored together.
BATCH, GROUP_BYTES = 4, 16 << 20
#: Parts in which a language's phrases are ranked first.
PARTS = 64

_PIECE_ENDS = np.zeros(256, dtype=bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WHITE = _PIECE_ENDS.copy()
_WHITE[[0x20, 0x09]] = True


@dataclass
class Index:
    """Words of a shard (number 0 stands between pieces) and the two orders of its positions."""

    words: pa.Array
    before: np.ndarray
    after: np.ndarray


def indexed(texts: pa.Array, longest: int = LONGEST) -> Index:
    """The index of texts; pieces end at punctuation, line breaks and the ends of texts."""
    joined = "\n".join(pc.ascii_lower(texts).to_pylist()).encode()
    data = np.frombuffer(joined, dtype=np.uint8)
    white = _WHITE[data]
    edges = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Index(pa.array(["-"]), np.zeros(1, dtype=np.int32), np.zeros(1, dtype=np.int32))
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    spoken = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[~white])).dictionary_encode()
    numbers = spoken.indices.to_numpy() + 1
    piece = np.cumsum(_PIECE_ENDS[data])[starts]
    breaks = np.flatnonzero(np.diff(piece)) + 1
    line = np.insert(numbers, np.concatenate(([0], breaks)), 0).astype(np.int32)
    words = pa.concat_arrays([pa.array(["-"]), spoken.dictionary.cast(pa.string())])
    return Index(words, _preceding(line, longest - 1), _preceding(line[::-1], longest - 1))


def _preceding(line: np.ndarray, depth: int) -> np.ndarray:
    """The word before each position, in the order of the next ``depth`` words."""
    order = np.arange(len(line))
    for ahead in reversed(range(max(depth, 1))):
        order = order[np.argsort(np.roll(line, -ahead)[order], kind="stable")]
    return line[order - 1]


@dataclass
class Phrases:
    """Phrases of one length: their words' numbers, counts and intervals in both orders."""

    numbers: np.ndarray
    count: np.ndarray
    front: np.ndarray
    back: np.ndarray

    def only(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.numbers[kept], self.count[kept], self.front[kept], self.back[kept])


def single_words(index: Index) -> Phrases:
    """All words as phrases of length 1."""
    count = np.bincount(index.before, minlength=len(index.words))
    start = np.cumsum(count) - count
    return Phrases(np.arange(len(count))[:, None], count, start, start).only(np.arange(1, len(count)))


def extended(index: Index, phrases: Phrases, left: bool) -> Phrases:
    """All phrases with one more word on the left or right."""
    around = index.before if left else index.after
    own, other = (phrases.front, phrases.back) if left else (phrases.back, phrases.front)
    owner = np.repeat(np.arange(len(own)), phrases.count)
    first = np.cumsum(phrases.count) - phrases.count
    place = np.arange(len(owner)) - first[owner] + own[owner]
    # Words of one interval together, each word's places in order.
    order = np.argsort(owner * len(index.words) + around[place], kind="stable")
    owner, place = owner[order], place[order]
    word = around[place]
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])))) if len(word) else np.empty(0, dtype=np.int64)
    count = np.diff(np.append(new, len(word)))
    owner, word, place = owner[new], word[new], place[new]
    # The interval of word + phrase begins where the first of these places leads; in the other order it lies within the phrase's own.
    begins = _led_to(around)[place]
    within = other[owner] + new - first[owner]
    numbers = np.column_stack((word, phrases.numbers[owner]) if left else (phrases.numbers[owner], word))
    front, back = (begins, within) if left else (within, begins)
    return Phrases(numbers, count, front, back).only(word > 0)


def _led_to(around: np.ndarray) -> np.ndarray:
    """For every place in an order, the place of the position one word further."""
    to = np.empty(len(around), dtype=np.int64)
    to[np.argsort(around, kind="stable")] = np.arange(len(around))
    return to


def _codes(lang: str, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, given by the hashes of their words, one row each."""
    total = np.full(len(words), int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for column in words.T:
            total = mixed(total * np.uint64(31) + column)
    return total


def _shards(documents: DataFrame, longest: int) -> DataFrame:
    """One row for every shard of one language: ``lang``, ``n_words``, ``words``, ``before`` and ``after``."""

    def row(lang: str, texts: list[pa.Array]) -> pa.RecordBatch:
        index = indexed(pa.concat_arrays(texts), longest)
        columns = {
            "lang": pa.array([lang]),
            "n_words": pa.array([np.count_nonzero(index.before)], pa.int64()),
            "words": pa.array([" ".join(index.words.to_pylist())]),
            "before": pa.array([index.before.tobytes()], pa.binary()),
            "after": pa.array([index.after.tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = defaultdict(list)
        held: Counter[str] = Counter()
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                for lang in part.column("lang").unique().to_pylist():
                    texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
                    waiting[lang].append(texts)
                    held[lang] += texts.nbytes
                    if held[lang] >= SHARD_BYTES:
                        yield row(lang, waiting.pop(lang))
                        held[lang] = 0
        for lang, texts in waiting.items():
            yield row(lang, texts)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(build, "lang string, n_words long, words string, before binary, after binary")


def _grown(index: Index, frequent: Callable[[np.ndarray], np.ndarray], longest: int) -> Iterator[Phrases]:
    """Phrases of length 1, 2 and so on; all their parts are frequent."""
    phrases = single_words(index)
    yield phrases
    for width in range(1, longest):
        phrases = extended(index, phrases.only(frequent(phrases.numbers)), left=width % 2 == 1)
        phrases = phrases.only(frequent(phrases.numbers[:, :-1]) & frequent(phrases.numbers[:, 1:]))
        yield phrases


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Index, np.ndarray]]:
    """Language, index and word hashes of every shard."""
    for batch in batches:
        for lang, words, *orders in zip(*batch.columns, strict=True):
            before, after = (np.frombuffer(order.as_buffer(), dtype=np.int32) for order in (*orders, *orders)[:2])
            words = words.as_py()
            yield lang.as_py(), Index(pa.array(words.split(" ")), before, after), word_hashes(np.frombuffer(words.encode(), dtype=np.uint8))[1]


def _frequent_codes(shards: DataFrame, tables: list[np.ndarray], least: int) -> DataFrame:
    """Codes of the frequent phrases that are one word longer than those of the last table."""
    shared = shards.sparkSession.sparkContext.broadcast(tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index, hashes in _opened(batches):
            frequent = lambda numbers: bit_table.held(shared.value[numbers.shape[1] - 1], _codes(lang, hashes[numbers]))
            *_, phrases = _grown(index, frequent, len(shared.value) + 1)
            yield pa.RecordBatch.from_pydict({"code": _codes(lang, hashes[phrases.numbers]).view(np.int64), "n": phrases.count.astype(np.int64)})

    # Words and pairs only grow to the left, so their passes leave the other order unread.
    read = shards.select("lang", "words", "before", *(["after"] if len(tables) > 1 else []))
    return read.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("code")


def _counted(shards: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """Words and counts of all phrases that the tables hold."""
    shared = shards.sparkSession.sparkContext.broadcast(tables)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index, hashes in _opened(batches):
            frequent = lambda numbers: bit_table.held(shared.value[numbers.shape[1] - 1], _codes(lang, hashes[numbers]))
            for phrases in _grown(index, frequent, len(shared.value)):
                phrases = phrases.only(frequent(phrases.numbers))
                spelled = pc.binary_join_element_wise(*(index.words.take(pa.array(column)) for column in phrases.numbers.T), " ")
                columns = {"lang": pa.array([lang] * len(spelled), pa.string()), "phrase": spelled, "n": phrases.count.astype(np.int64)}
                yield pa.RecordBatch.from_pydict(columns)

    read = shards.select("lang", "words", "before", "after")
    return read.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


@contextmanager
def _small_batches(shards: DataFrame) -> Iterator[None]:
    """Let readers and tasks take few shards at a time while counts run, since one row holds a whole index."""
    conf = shards.sparkSession.conf
    before = {name: conf.get(name) for name in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")}
    for name in before:
        conf.set(name, str(BATCH))
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _scored(phrases: DataFrame, longest: int) -> DataFrame:
    """Phrases of two and more words with the counts and score of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = phrases.where(F.size(words) > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.lit(longest)), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    exact = cuts.select("lang", "phrase", "a", "k", "l", "r", (a * a * 1_000_000).alias("over"), (l * r).alias("under"))
    score = F.expr("over div under").alias("score")
    weakest = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside(phrases: DataFrame, longest: int) -> DataFrame:
    """For each phrase inside a longer one, the count of the most frequent such phrase."""
    words = F.split("phrase", " ")

    def within(width: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        parts = F.transform(starts, lambda at: F.array_join(F.slice(words, at, F.lit(width)), " "))
        return phrases.where(F.size(words) > width).select("lang", "n", F.explode(parts).alias("phrase"))

    found = map(within, range(2, longest))
    together = reduce(DataFrame.unionByName, found, phrases.where("false").select("lang", "n", "phrase"))
    return together.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, inside: int = INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language by score, with their counts.

    ``documents`` has ``lang`` and ``text``; other columns are ignored. Null
    languages are ``und``, null texts empty, and repeated rows count again. ``a``
    is the count of the phrase, ``l`` and ``r`` those of its two parts at the
    weakest cut, and ``n`` counts all words of the language. ``score`` is a * a in
    millionths of l * r. A phrase that mostly occurs inside a longer one is left out.
    """
    path = fresh_path(documents.sparkSession, "phrase-index")
    # Rows are large, so the writer looks at the size of its buffer after every few of them.
    checks = {f"parquet.{part}.size.row.check.min": str(BATCH) for part in ("page", "block")}
    _shards(documents, longest).write.options(**checks, **{"parquet.block.size": str(GROUP_BYTES)}).parquet(path)
    shards = documents.sparkSession.read.parquet(path)
    tables: list[np.ndarray] = []
    for _ in range(longest):
        with _small_batches(shards):
            codes = checkpointed(_frequent_codes(shards, tables, least))
        tables.append(bit_table.table_of(codes, F.col("code")))
    with _small_batches(shards):
        everything = checkpointed(_counted(shards, tables).where(F.col("n") >= least))

    kept = _scored(everything, longest).join(_inside(everything, longest), ["lang", "phrase"], "left")
    kept = kept.where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * inside)
    order = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = kept.withColumn("_place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two and three words in all documents, ranked within each language."""
    return phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
