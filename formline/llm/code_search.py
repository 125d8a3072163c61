"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, and the index lists every distinct code under each
of its segment values. Two codes that differ in few bits agree closely in some
segment: with m segments, all codes within m * (r + 1) - 1 bits of a query have a
segment within r bits of the query's. So the radius r grows from 0, each round
looks up the segment values within r, and a query is finished as soon as its k-th
neighbour lies within the distance that is covered.
"""

from __future__ import annotations

from itertools import combinations
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.session import checkpointed

#: Length of the codes.
BITS = 64
#: Neighbours of each query.
NEAREST = 10
#: One row in so many is a query.
QUERY_EVERY = 50


def sign_code(embedding: Column) -> Column:
    """One bit for each of the first 64 dimensions: whether the value is above 0. Null stays null."""
    bits = F.transform(F.slice(embedding, 1, BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(0))
    return F.when(embedding.isNotNull(), F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit)))


def segment_widths(codes: int) -> list[int]:
    """Widths of the segments: as many values as there are codes, so that a value lists few."""
    count = max(2, min(16, round(BITS / log2(max(codes, 16)))))
    return [BITS * (i + 1) // count - BITS * i // count for i in range(count)]


def _segments(code: Column, widths: list[int], radius: int | None = None) -> Column:
    """(segment, value) of a code; with a radius, all values within so many bits."""
    parts = []
    for i, width in enumerate(widths):
        value = F.shiftrightunsigned(code, sum(widths[:i])).bitwiseAND(F.lit((1 << width) - 1))
        if radius is None:
            parts.append(F.array(F.struct(F.lit(i).alias("segment"), value.alias("value"))))
        else:
            flips = [sum(1 << bit for bit in bits) for r in range(min(radius, width) + 1) for bits in combinations(range(width), r)]
            masks = F.split(F.lit(",".join(map(str, flips))), ",").cast("array<bigint>")
            parts.append(_near(masks, i, value))
    return F.concat(*parts)


def _near(masks: Column, segment: int, value: Column) -> Column:
    return F.transform(masks, lambda mask: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value")))


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query``, ``id``, ``distance`` and ``rank`` of the k nearest other rows of every query.

    Both frames have ``id`` and ``code``. Of rows at the same distance the smaller
    ids come first. Rows without an id or code are no neighbours and get none. A
    query has fewer than k neighbours only where there are no more rows.
    """
    codes = codes.where("id is not null and code is not null").select("id", "code").distinct()
    queries = queries.where("id is not null and code is not null").select(F.col("id").alias("query"), F.col("code").alias("asked")).distinct()
    # Of equal codes no query needs more than the k + 1 smallest ids, one of which may be its own.
    by_id = Window.partitionBy("code").orderBy("id")
    members = checkpointed(codes.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1))
    distinct = members.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("members"))
    widths = segment_widths(members.where("place = 1").count())
    index = checkpointed(distinct.withColumn("at", F.explode(_segments(F.col("code"), widths))).select("at.*", "code", "first", "members"))

    # A query has thousands of values to look up, so few queries make a large task.
    tasks = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    waiting = checkpointed(queries.select("asked").distinct().repartition(tasks, "asked"))
    shells, radius = [], 0
    while not waiting.isEmpty() and len(widths) * radius <= BITS:
        low, high = len(widths) * radius, len(widths) * (radius + 1) - 1
        probes = waiting.withColumn("at", F.explode(_segments(F.col("asked"), widths, radius))).select("asked", "at.*")
        apart = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
        met = probes.join(index, (probes.segment == index.segment) & (probes.value == index.value) & apart.between(low, high))
        shell = met.select("asked", "code", "first", "members", apart.alias("distance")).distinct()
        closest = Window.partitionBy("asked").orderBy("distance", "first")
        shells.append(checkpointed(shell.withColumn("near", F.row_number().over(closest)).where(F.col("near") <= k + 1).drop("near")))
        found = shells[0]
        for more in shells[1:]:
            found = found.unionByName(more)
        done = found.groupBy("asked").agg(F.sum("members").alias("members")).where(F.col("members") > k)
        waiting = checkpointed(waiting.join(done, "asked", "left_anti").repartition(tasks, "asked"))
        radius += 1
    if not shells:
        return queries.select("query", F.col("query").alias("id"), F.lit(0).alias("distance"), F.lit(0).alias("rank")).limit(0)
    closest = Window.partitionBy("asked").orderBy("distance", "first")
    kept = found.withColumn("near", F.row_number().over(closest)).where(F.col("near") <= k + 1).select("asked", "code", "distance")
    ranked = queries.join(kept, "asked").join(members.select("code", "id"), "code").where("id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    return ranked.select("query", "id", "distance", rank.alias("rank")).where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codes = checkpointed(embeddings.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return nearest(codes, codes.where(F.col("id") % QUERY_EVERY == 0))
