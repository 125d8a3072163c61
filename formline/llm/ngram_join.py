"""Exact similarity self-join of documents on word shingles, by parity sketches.

Documents with equal shingle sets form one class, and one of each class goes on.
Its shingles are dealt to segments by hash, and each segment holds the parity
(xor) of its shingles' hashes. A shingle that only one of two documents has can
change one segment, so the number of segments that differ is at most the size of
the symmetric difference. Documents are compared within bands of set sizes; a
band has more segments than a linked pair in it can differ by, so linked
documents agree in at least one segment, and sharing a segment makes a candidate.
Empty segments would make candidates of unrelated documents. A document lists its
filled segments in order until they outnumber what a linked partner can change:
of the two lists, the one that ends first holds a segment that both have. Only a
document with too few filled segments lists all, empty ones included.

Segments that few documents share give all their pairs. One that many share, as
in large groups of near copies, is searched in blocks: a first pass keeps only a
spanning forest of the pairs that short parity sketches allow, and once those are
verified a second pass adds the allowed pairs that still lie in different
components. Every candidate is thus verified or known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.llm.components import components
from formline.llm.shingles import each_set, mixed
from formline.session import checkpointed

#: Linked when PERCENT * union <= 100 * intersection.
PERCENT = 90
#: Words in a shingle.
WORDS = 3
#: Documents that share a segment and are still paired directly.
FEW = 16
#: Documents that one task compares at once where many share a segment.
BLOCK = 4096
#: Bits of the short sketches, and the least of the whole ones.
SKETCH_BITS = 1024


def most_apart(sizes, percent: int):
    """Largest symmetric difference of linked sets whose sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def bands(percent: int, largest: int) -> np.ndarray:
    """First set size of each band; linked sets lie in one band or in two neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts, dtype=np.int64)


def segment_keys(shingles: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's segments in its own band and in the next."""
    count = len(shingles)
    own = int(np.searchsorted(starts, count, side="right")) - 1
    keys = []
    for band in (own, own + 1):
        largest = int(starts[band + 1]) - 1
        most = most_apart(2 * largest, percent)
        segments = most + most // 16 + 2  # some to spare, since a few stay empty
        place = (shingles >> np.uint64(20)) % np.uint64(segments)
        order = np.argsort(place, kind="stable")
        at, first = np.unique(place[order], return_index=True)
        parity = np.bitwise_xor.reduceat(mixed(shingles[order]), first)
        needed = most_apart(count + min(largest, count * 100 // percent), percent) + 1
        if len(at) < needed:
            filled = parity
            parity = np.zeros(segments, dtype=np.uint64)
            parity[at.astype(np.int64)] = filled
            at, needed = np.arange(segments, dtype=np.uint64), segments
        with np.errstate(over="ignore"):
            keys.append(mixed(parity[:needed] + at[:needed] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band << 40)))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the number of shingles that fall on each of so many bits, as longs."""
    parity = np.bincount((mixed(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(bool)).view(np.int64)


def whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch with at least one bit for each shingle, its length a power of two."""
    return parity_sketch(shingles, max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length()))


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(shingles))], dtype=np.uint64)
    return int(np.bitwise_xor.reduce(mixed(both + np.arange(2, dtype=np.uint64))).view(np.int64))


def _described(documents: DataFrame, words: int) -> DataFrame:
    """Set size, name of the set, short and whole sketch of every document."""

    def described(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None
        return len(shingles), set_name(shingles), parity_sketch(shingles, SKETCH_BITS), whole_sketch(shingles)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [described(s) for s in each_set(batch.column("text"), words)]
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "size", "class", "sketch", "whole"])

    return documents.mapInArrow(describe, "id long, size long, class long, sketch array<long>, whole array<long>")


def _segments(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """One row for each segment of each set: ``key`` and ``class``. Copies within a batch count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = bands(percent, 1 << 40)
        for batch in batches:
            seen = set()
            keys, classes = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
            for shingles in each_set(batch.column("text"), words):
                if len(shingles) and (name := set_name(shingles)) not in seen:
                    seen.add(name)
                    keys.append(segment_keys(shingles, starts, percent))
                    classes.append(np.full(len(keys[-1]), name))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes))], ["key", "class"])

    return documents.mapInArrow(cut, "key long, class long")


def _shingled(documents: DataFrame, words: int) -> DataFrame:
    """The shingle sets of documents, by the names of the sets."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in each_set(batch.column("text"), words) if len(s)]
            names = pa.array([set_name(s) for s in sets], type=pa.int64())
            yield pa.RecordBatch.from_arrays([names, pa.array([s.view(np.int64) for s in sets], type=pa.list_(pa.int64()))], ["class", "shingles"])

    return documents.select("text").mapInArrow(shingle, "class long, shingles array<long>")


def _folded(sketch: Column) -> Column:
    """The sketch of half the length: parities of bits that lie half a sketch apart are added."""
    half = F.floor(F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda low, high: low.bitwiseXOR(high))


def _allowed(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and whole sketches leave room for a link."""
    sides = [sketched.select(F.col("class").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "whole"))) for side in "ab"]
    # Sizes of linked sets differ by less than half, so their sketches by one fold at most.
    near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    longer = F.size("whole_a") - F.size("whole_b")
    one = F.when(longer > 0, _folded(F.col("whole_a"))).otherwise(F.col("whole_a"))
    other = F.when(longer < 0, _folded(F.col("whole_b"))).otherwise(F.col("whole_b"))
    bits = F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    room = F.floor((F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(near & (apart <= room)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are as alike as asked."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(F.col("common") * 100 >= union * percent).select("a", "b")


def _forest(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Closest pairs that span what the sketches allow to be linked."""
    count = len(ids)
    nearest, parent = np.full(count, np.inf), np.full(count, -1)
    waiting, at, edges = np.ones(count, dtype=bool), 0, []
    while True:
        waiting[at] = False
        apart = np.bitwise_count(sketches ^ sketches[at]).sum(axis=1, dtype=np.int64)
        closer = waiting & (apart <= most_apart(sizes + sizes[at], percent)) & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], at
        if not waiting.any():
            return edges
        at = int(np.where(waiting, nearest, np.inf).argmin())
        if not waiting[at]:
            at = int(waiting.argmax())
        if parent[at] >= 0:
            edges.append((ids[parent[at]], ids[at]))


def _across(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """All allowed pairs that lie in different components."""
    edges = []
    for at in range(len(ids) - 1):
        rest = slice(at + 1, None)
        other = np.flatnonzero(groups[rest] != groups[at]) + at + 1
        apart = np.bitwise_count(sketches[other] ^ sketches[at]).sum(axis=1, dtype=np.int64)
        edges += [(ids[at], ids[i]) for i in other[apart <= most_apart(sizes[other] + sizes[at], percent)]]
    return edges


def _crowded_pairs(members: DataFrame, percent: int, across: bool) -> DataFrame:
    """Candidate pairs of segments that many share, from blocks of their members."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        sketches = np.stack(block["sketch"]).view(np.uint64)
        ids, sizes = block["class"].to_numpy(), block["size"].to_numpy()
        found = _across(ids, sizes, sketches, block["component"].to_numpy(), percent) if across else _forest(ids, sizes, sketches, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = F.sequence(F.lit(0), F.floor((F.col("sharing") - 1) / BLOCK).cast("int"))
    own = F.floor((F.col("place") - 1) / BLOCK).cast("int")
    placed = members.withColumn("own", own).withColumn("other", F.explode(blocks))
    pairs = placed.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.applyInPandas(search, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def with_components(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every row of ``id`` and ``text``.

    Two documents are linked when their sets of distinct word shingles have at
    least ``percent`` per cent (over 50) of their union in common; a component is named by
    its smallest id. Texts without words, or null, are linked with nothing, and
    so are rows without an id, whose component is null. Rows that repeat an id
    count as one document with all their texts.
    """
    documents = documents.select("id", "text")
    described = checkpointed(_described(documents, words))
    named = described.where("class is not null and id is not null")

    sharing = Window.partitionBy("key")
    segments = _segments(documents.where("id is not null"), words, percent)
    name = F.xxhash64("class")
    placed = segments.withColumns(
        {
            "sharing": F.count("*").over(sharing),
            "place": F.row_number().over(sharing.orderBy("class")),
            # A class can be listed more than once, which would cancel out in an xor but not in sums.
            "members": F.struct(F.sum(F.shiftrightunsigned(name, 34)).over(sharing), F.sum(name.bitwiseAND(F.lit((1 << 34) - 1))).over(sharing)),
        }
    )
    listed = checkpointed(placed.where("sharing > 1"))
    # Near copies share most of their segments; one segment for each different list of members is enough.
    once = listed.where("place = 1").groupBy("sharing", "members").agg(F.min("key").alias("key"))
    shared = checkpointed(listed.drop("members").join(once.select("key"), "key", "left_semi"))
    few = shared.where(F.col("sharing") <= FEW)
    direct = few.alias("l").join(few.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.class") < F.col("r.class")))
    direct = direct.select(F.col("l.class").alias("a"), F.col("r.class").alias("b")).distinct()

    classes = checkpointed(named.groupBy("class").agg(F.min("id").alias("id")))
    sketched = named.join(classes, ["class", "id"]).groupBy("class").agg(*(F.first(c).alias(c) for c in ("size", "sketch", "whole")))
    crowded = checkpointed(shared.where(F.col("sharing") > FEW).join(sketched.drop("whole"), "class"))
    forest = checkpointed(_crowded_pairs(crowded, percent, across=False))
    pairs = checkpointed(_allowed(direct.unionByName(forest).distinct(), sketched, percent))
    # Both ends of a pair that a later pass adds are in the forest already, so these sets serve both passes.
    asked = pairs.unionByName(forest).select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    sets = checkpointed(_shingled(documents.join(asked, "id"), words))
    links = checkpointed(_verified(pairs, sets, percent))

    known = components(links).withColumnRenamed("node", "class")
    grouped = crowded.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    apart = _crowded_pairs(grouped, percent, across=True).join(pairs, ["a", "b"], "left_anti")
    apart = checkpointed(_allowed(apart, sketched, percent))
    linked = components(links.unionByName(_verified(apart, sets, percent))).withColumnRenamed("node", "class")

    # Components of classes were named by a class; documents name them by their smallest id.
    placed = named.select("id", "class").join(linked, "class", "left").select("id", F.coalesce("component", "class").alias("group"))
    smallest = placed.groupBy("group").agg(F.min("id").alias("low"))
    found = components(placed.join(smallest, "group").select(F.col("low").alias("a"), F.col("id").alias("b")))
    joined = described.select("id", F.coalesce("size", F.lit(0)).alias("n_shingles")).join(found.withColumnRenamed("node", "id"), "id", "left")
    return joined.select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 90 % of three-word shingles in common."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    linked = with_components(documents)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
