"""The trie of conversation prefixes, built by halving heights as in a van Emde Boas layout.

A forest of sequences is cut at half its height. Every prefix that ends at the cut
gets a name, the parts above the cut form an upper forest, and the parts below it
form lower forests that hang on the names. Both are again forests of half the
height, so one pass treats all of them at once, and the number of passes grows
with the logarithm of the longest conversation. Equal parts are merged, with the
number of conversations they stand for, before they are cut again. On the way
back the totals of every lower forest are grafted onto the nodes above its cut.

Turns are told apart by a digest of role and text, so no text is ever shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.session import checkpointed

#: Conversation ids that are joined to one text before a node's digest reads them.
BLOCK = 4096
#: Characters that order the texts of turns with equal numbers.
BEGINNING = 64


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: an array of (mark, chars) in order.

    Turns are ordered by ``turn``, null first, then by role and by how the text
    begins; repeated rows are repeated turns. Null roles and texts count as empty, null ids as one
    conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    marked = turns.select("conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, BEGINNING).alias("begins"), mark.alias("mark"), F.char_length(text).cast("long").alias("chars")).alias("turn"))
    gathered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["mark"].alias("mark"), t["chars"].alias("chars"))).alias("turns"))


def _below(name: Column, mark: Column) -> Column:
    """Name of the prefix that adds one turn to a named prefix."""
    return F.unhex(F.md5(F.concat(name, mark)))


def _end(top: Column, turns: Column) -> Column:
    """Name of the prefix that adds all ``turns`` to ``top``."""
    return F.aggregate(turns, top, lambda name, turn: _below(name, turn["mark"]))


def _path(top: Column, turns: Column) -> Column:
    """Names of all prefixes on the way from ``top`` through ``turns``."""
    step = lambda names, turn: F.concat(names, F.array(_below(F.element_at(names, -1), turn["mark"])))
    return F.slice(F.aggregate(turns, F.array(top), step), F.lit(2), F.size(turns))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("top", "depth", "turns").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _nodes(parts: DataFrame) -> DataFrame:
    """Nodes of forests of height 1, each its own only leaf."""
    turn = F.col("turns")[0]
    rows = parts.select("top", "depth", turn["mark"].alias("mark"), turn["chars"].alias("chars"), "n_convs", "conv_id")
    nodes = rows.groupBy("top", "depth", "mark", "chars").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return nodes.select(
        _below(F.col("top"), F.col("mark")).alias("name"),
        F.col("top").alias("parent"),
        (F.col("depth") + 1).alias("depth"),
        "conv_id",
        "n_convs",
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )


def _grown(parts: DataFrame, height: int) -> DataFrame:
    """Nodes of all forests of ``parts``, with totals over the subtrees within each forest."""
    if height == 1:
        return checkpointed(_nodes(parts))
    half = height // 2
    long = parts.where(F.size("turns") > half)
    upper = F.slice("turns", 1, half)
    above = long.withColumn("turns", upper)
    below = long.withColumns({"top": _end(F.col("top"), upper), "depth": F.col("depth") + half, "turns": F.slice("turns", half + 1, height)})
    cut = checkpointed(_merged(above.unionByName(below)).unionByName(parts.where(F.size("turns") <= half)))
    nodes = _grown(cut, half)

    # A cut prefix counted as one leaf; its lower forest takes that leaf's place in all nodes above.
    paths = long.select("top", upper.alias("turns")).distinct().select(_path(F.col("top"), F.col("turns")).alias("path"))
    hanging = nodes.groupBy("parent").agg((F.sum("n_leaves") - 1).alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    grafts = paths.join(hanging, F.element_at("path", -1) == F.col("parent")).select(F.explode("path").alias("name"), "more_leaves", "more_saved")
    added = grafts.groupBy("name").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
    totals = {
        "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
    }
    return checkpointed(nodes.join(added, "name", "left").withColumns(totals).select(*nodes.columns))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are sorted and joined in blocks by many tasks; one task then reads a node's
    blocks in order and feeds them to the digest, holding one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state, done = None, None, []
        for batch in batches:
            for node, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if node != name:
                    if name is not None:
                        done.append((name, state.hexdigest()))
                    name, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digest_batch(done)
            done = []
        yield _digest_batch([(name, state.hexdigest())] if name is not None else [])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("name", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.where("block is not null").repartition("name").sortWithinPartitions("name", "block")
    return ordered.select("name", "ids").mapInArrow(digest, "name binary, ends_sha256 string")


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["name", "ends_sha256"])


def trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct prefix of the conversations that :func:`sequences` returns.

    ``conv_id`` is the smallest conversation that starts with the prefix and
    ``depth`` its number of turns, 0 for the root, of which there is always one if
    there are conversations. ``n_convs`` counts the conversations below a node,
    ``n_children`` and ``n_leaves`` nodes. ``saved_tokens`` is the text, in
    characters, that a cache of shared prefixes need not read again.
    ``ends_sha256`` digests the ids of the conversations that end at the node.
    A conversation without an id counts, but never gives its name.
    """
    root = F.lit(b"")
    known = checkpointed(conversations.select("conv_id", "turns", _end(root, F.col("turns")).alias("name")))
    longest = known.agg(F.max(F.size("turns"))).first()[0]
    if longest is None:
        longest = 0
    whole = known.select(root.alias("top"), F.lit(0).cast("long").alias("depth"), "turns", F.lit(1).cast("long").alias("n_convs"), "conv_id")
    spoken = checkpointed(_merged(whole.where(F.size("turns") > 0)))
    nodes = _grown(spoken, 1 << max(longest - 1, 0).bit_length())

    everyone = known.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    first = nodes.where("depth = 1").agg(F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    top = everyone.crossJoin(F.broadcast(first)).select(  # one row each
        root.alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", "n_leaves", "saved_tokens"
    )
    nodes = nodes.unionByName(top)
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "name")
    described = nodes.join(children, "name", "left").join(_end_digests(known), "name", "left")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return described.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
