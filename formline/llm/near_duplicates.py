"""Groups of near-duplicate documents by SetSketch registers.

Every shingle of a document drops points on registers at random times, and a
register keeps the earliest, rounded down on an exponential scale. Registers of a
union are the larger of its parts', so sketches can be merged, and two registers are
equal about as often as the sets are alike. Documents that agree in all registers of
a band are candidates.

From how many registers are larger, smaller and equal, and from the sizes of both
sets, the likeliest similarity follows. Candidates go on unless the asked similarity
is far less likely, and are then confirmed on their full sets. 32 bands of four
registers lose a link at 80 % with a chance of 5e-8, and closer ones more rarely.

A band that many documents share does not give all its pairs. First each of its
documents is compared with one of them. Where that leaves a band in several
components, only the documents outside its largest component are compared with the
rest: first each with the closest one, which joins most of them, then with all that
still lie in other components. The second time whole sets are compared on the spot, and
only links leave the task, at most one for each document and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import bit_table
from formline.llm.components import components
from formline.llm.shingles import each_part, each_set, mixed, shingle_sets
from formline.session import checkpointed

#: Linked when PERCENT * union <= 100 * intersection.
PERCENT = 80
#: Words in a shingle.
WORDS = 4
#: Registers of a sketch, and of one band.
REGISTERS, BAND = 128, 4
#: Ratio of neighbouring register values, and how far the scale reaches above the first point of a single shingle.
BASE, REACH = 1.001, 20.0
#: A candidate is dropped when the asked similarity is less likely than the likeliest by this factor's logarithm.
DOUBT = 20.0
#: Documents of a band that are still paired directly, and those that a task compares at once.
FEW, BLOCK = 8, 1024


def sketches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Registers of several sets, one row each; ``ends`` are the sets' ends in ``hashes``.

    Only points that can still be the earliest of their register are made: late
    ones are left out, unless a register stays empty and its set is done again.
    """
    sizes = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    earliest = np.full(len(sizes) * REGISTERS, np.inf)
    todo, last = sizes > 0, (np.log(REGISTERS) + 5) / np.maximum(sizes, 1)
    while todo.any():
        some = np.flatnonzero(todo[owner])
        state, whose, time = hashes[some], owner[some], np.zeros(len(some))
        while len(whose):
            with np.errstate(over="ignore"):
                state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS
            early = time < last[whose]
            state, whose, time = state[early], whose[early], time[early]
            np.minimum.at(earliest, whose * REGISTERS + (state % np.uint64(REGISTERS)).astype(np.int64), time)
        todo = np.isinf(earliest.reshape(-1, REGISTERS)).any(axis=1) & (sizes > 0)
        last = last * 2
    with np.errstate(divide="ignore"):
        value = np.floor(1 - np.log(earliest / REACH) / np.log(BASE))
    return np.clip(value, 0, 65535).astype(np.uint16).reshape(-1, REGISTERS)


def _unlike(part: np.ndarray) -> np.ndarray:
    """Chance that the first register is larger, for the share of the union that only its set has."""
    return -np.log1p(-np.clip(part, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)


def likeliest(larger: np.ndarray, smaller: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity, from how many registers differ in which way and both sizes."""
    u, v = size / (size + other), other / (size + other)
    equal = REGISTERS - larger - smaller
    # The likelihood is highest where a quadratic function of the similarity is 0.
    square, line, rest = u * v * REGISTERS, equal * (u * u + v * v) + v * v * larger + u * u * smaller, equal * u * v
    found = (line - np.sqrt(np.maximum(line * line - 4 * square * rest, 0))) / (2 * square)
    return np.clip(found, 0, np.minimum(u / v, v / u))


def plausible(larger: np.ndarray, smaller: np.ndarray, size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets may be as alike as asked."""

    def likelihood(similarity: np.ndarray | float) -> np.ndarray:
        u, v = size / (size + other), other / (size + other)
        up, down = _unlike(u - v * similarity), _unlike(v - u * similarity)
        return larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - up - down, 1e-12, 1))

    best = likeliest(larger, smaller, size, other)
    fits = np.minimum(size, other) * 100 >= np.maximum(size, other) * percent
    return fits & ((best * 100 >= percent) | (likelihood(best) - likelihood(percent / 100) < DOUBT))


def _described(documents: DataFrame, words: int) -> DataFrame:
    """Adds to every row its own number, a hash of id and text, and its set's size, name (which equal sets share) and registers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, drawn = [np.empty(0, dtype=np.int64)], [], []
            for part in each_part(batch.column("text")):
                hashes, ends = shingle_sets(part, words)
                starts, filled = np.concatenate(([0], ends[:-1])), np.diff(ends, prepend=0) > 0
                sums = np.zeros((len(ends), 2), dtype=np.uint64)
                if filled.any():
                    for column, values in enumerate((hashes, mixed(hashes))):
                        sums[filled, column] = np.add.reduceat(values, starts[filled])
                sizes.append(np.diff(ends, prepend=0))
                names += [row.tobytes() if some else None for row, some in zip(sums, filled, strict=True)]
                drawn += [row.tobytes() if some else None for row, some in zip(sketches(hashes, ends), filled, strict=True)]
            new = [pa.array(np.concatenate(sizes)), pa.array(names, pa.binary()), pa.array(drawn, pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "code")), *new], ["row", "id", "code", "size", "name", "registers"])

    numbered = documents.withColumns({"row": F.monotonically_increasing_id(), "code": _code()})
    return numbered.mapInArrow(describe, "row long, id long, code long, size long, name binary, registers binary")


def _code() -> Column:
    return F.xxhash64("id", "text")


def _bands(sets: DataFrame) -> DataFrame:
    """One row for each band of each set: ``node``, ``band`` and ``key``."""
    width = 2 * BAND
    key = lambda band: F.xxhash64(band, F.substring("registers", band * width + 1, F.lit(width)))
    return sets.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), key)).alias("band", "key"))


def _plausible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers leave room for a link."""

    @F.pandas_udf("boolean")
    def near(of_a: pd.Series, of_b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), dtype=np.uint16).reshape(-1, REGISTERS) for side in (of_a, of_b))
        return pd.Series(plausible((one > other).sum(axis=1), (one < other).sum(axis=1), size_a.to_numpy(), size_b.to_numpy(), percent))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("registers").alias(f"of_{side}")), side)
    return pairs.where(near("of_a", "of_b", "size_a", "size_b")).select("a", "b")


def _texts_of(nodes: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the given sets. Most other texts are left behind before the join."""
    asked = nodes.distinct().join(sets.select("node", "id", "code"), "node")
    table = documents.sparkSession.sparkContext.broadcast(bit_table.table_of(asked, F.col("code")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bit_table.held(table.value, batch.column("code").to_numpy())))

    found = documents.select("id", _code().alias("code"), "text").mapInArrow(keep, "id long, code long, text string")
    return found.join(asked, ["id", "code"]).select("node", "text").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are as alike as asked. Texts travel, since their hashes take more room."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(*(each_set(batch.column(c), words) for c in ("of_a", "of_b")), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(both * 100 >= (len(one) + len(other) - both) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), sets, documents)
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"of_{side}")), side)
    return checkpointed(pairs.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long").distinct())


def _crowded_pairs(members: DataFrame, percent: int, words: int | None = None) -> DataFrame:
    """Pairs of different components in bands that many share, from blocks of their members.

    ``members`` has the columns of :func:`_open_members`, ``size`` and ``registers``.
    Each document outside its band's largest component gives its closest plausible pair.
    With ``words``, members also have their ``text``, and the pairs are confirmed links
    that join all components which the block can join.
    """

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        ids, sizes, groups = (block[c].to_numpy() for c in ("node", "size", "component"))
        registers = np.frombuffer(b"".join(block["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
        held, band = np.flatnonzero(~asks), block["band"].iloc[0]
        known: dict[int, np.ndarray] = {}
        joined: dict[int, int] = {}

        def shingles(at: int) -> np.ndarray:
            if ids[at] not in known:
                known[ids[at]] = next(each_set(pa.array([block["text"].iloc[at]], pa.string()), words))
            return known[ids[at]]

        def top(group: int) -> int:
            while group in joined:
                group = joined[group]
            return group

        found = []
        for at in np.flatnonzero(asks):
            other = held[groups[held] != groups[at]]
            larger, smaller = (registers[other] > registers[at]).sum(axis=1), (registers[other] < registers[at]).sum(axis=1)
            near = np.flatnonzero(plausible(larger, smaller, sizes[other], np.full(len(other), sizes[at]), percent))
            near = other[near[np.argsort((larger + smaller)[near], kind="stable")]]
            if words is None:
                found += [(ids[at], ids[i]) for i in near[:1]]
                continue
            # A pair that shares several bands is compared in the first of them.
            equal = (registers[near] == registers[at]).reshape(len(near), REGISTERS // BAND, BAND).all(axis=2)
            for i in near[equal.argmax(axis=1) == band]:
                if top(groups[i]) != top(groups[at]):
                    both = len(np.intersect1d(shingles(i), shingles(at), assume_unique=True))
                    if both * 100 >= (sizes[i] + sizes[at] - both) * percent:
                        found.append((ids[at], ids[i]))
                        joined[top(groups[i])] = top(groups[at])
        return pd.DataFrame([(min(pair), max(pair)) for pair in found], columns=["a", "b"], dtype="int64")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, across = ("n_minor", "n") if asks else ("n", "n_minor")
        blocks = lambda count: F.ceil(F.col(count) / BLOCK)
        mine = F.pmod(F.xxhash64("node"), blocks(own))
        theirs = F.explode(F.sequence(F.lit(0).cast("long"), blocks(across) - 1))
        names = ("asking", "asked") if asks else ("asked", "asking")
        return rows.withColumns({"asks": F.lit(asks), names[0]: mine}).withColumn(names[1], theirs)

    both = dealt(members.where("minor"), True).unionByName(dealt(members, False))
    return both.groupBy("key", "asking", "asked").applyInPandas(search, "a long, b long").distinct()


def _open_members(shared: DataFrame, known: DataFrame) -> DataFrame:
    """Documents of all bands that lie in several components: ``n`` of them, ``n_minor`` outside the largest.

    ``minor`` tells whether a document is one of the latter.
    """
    placed = shared.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("part"))
    largest = parts.groupBy("key").agg(F.sum("part").alias("n"), F.max(F.struct("part", "component")).alias("major"))
    counts = {"n_minor": F.col("n") - F.col("major.part"), "minor": F.col("component") != F.col("major.component")}
    open_keys = largest.where(F.col("major.part") < F.col("n"))
    return checkpointed(placed.select("key", "band", "node", "component").join(open_keys, "key").withColumns(counts).drop("major"))


def _few_pairs(members: DataFrame) -> DataFrame:
    """All pairs of different components in bands that few share."""
    few = members.where(F.col("n") <= FEW)
    asking = few.where("minor").select("key", F.col("node").alias("l"), F.col("component").alias("of_l"))
    pairs = asking.join(few.select("key", F.col("node").alias("r"), F.col("component").alias("of_r")), "key").where("of_l <> of_r")
    return pairs.select(F.least("l", "r").alias("a"), F.greatest("l", "r").alias("b")).distinct()


def with_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles``, ``component`` and ``kept`` of every row of ``id`` and ``text``.

    Two documents are linked when their sets of distinct word shingles have at
    least ``percent`` per cent of their union in common. A component is named by its
    smallest id, and that document is the one to keep. Texts without words, or
    null, are linked with nothing. Rows without an id are too: their component is
    null, and they are kept. Rows that repeat an id are documents of their own.
    Other columns are ignored.
    """
    documents = documents.select("id", "text")
    described = checkpointed(_described(documents, words))
    named = described.where("name is not null and id is not null")
    nodes = checkpointed(named.groupBy("name").agg(F.min("row").alias("node"), F.min("id").alias("low")))
    sets = checkpointed(named.join(nodes, "name").where("row = node").select("node", "id", "code", "size", "registers"))

    bands = _bands(sets)
    leaders = bands.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("sharing")).where("sharing > 1")
    shared = checkpointed(bands.join(leaders.select("key", "leader"), "key"))
    led = shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(checkpointed(_plausible_pairs(led, sets, percent)), sets, documents, words, percent)
    shared = shared.select("key", "band", "node")
    crowded = _open_members(shared, components(links)).where(F.col("n") > FEW).join(sets, "node")
    closest = checkpointed(_crowded_pairs(crowded, percent).join(led, ["a", "b"], "left_anti"))
    links = links.unionByName(_confirmed(closest, sets, documents, words, percent))

    members = _open_members(shared, components(links))
    pairs = _few_pairs(members).join(led.unionByName(closest), ["a", "b"], "left_anti")
    few = _confirmed(checkpointed(_plausible_pairs(pairs, sets, percent)), sets, documents, words, percent)
    crowded = members.where(F.col("n") > FEW)
    texts = _texts_of(crowded.select("node"), sets, documents)
    many = checkpointed(_crowded_pairs(crowded.join(sets, "node").join(texts, "node"), percent, words))
    linked = components(links.unionByName(few).unionByName(many))

    grouped = nodes.join(linked, "node", "left").select("name", "low", F.coalesce("component", "node").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("low").alias("component"))
    component = grouped.join(smallest, "group").select("name", "component")
    found = described.select("id", F.col("size").alias("n_shingles"), "name").join(component, "name", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select("id", "n_shingles", component.alias("component"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 80 % of four-word shingles in common."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    grouped = with_groups(documents)
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
