"""Top-1 name-similarity join, exact and without storing candidate pairs.

Similarity is ``200 * LCS(a, b) / (len(a) + len(b))`` over matching keys
(:mod:`formline.functions.text`). For every source key the join returns the
candidate with the highest similarity, ties broken by caller-given columns.

Identical keys are settled by a plain equi-join. The other sources and the
candidates are dealt into blocks of bounded size, and every pair of blocks meets
in one group, where :func:`formline.functions.similarity.closest_keys` bounds
all pairs by their common characters and aligns only those that can still win.
Only each source's best pairs leave a group, so the rows that are shuffled and
stored grow with the keys and blocks, not with the pairs compared.

A source sharing no character with any candidate scores 0 against all of them
and takes the first candidate in tie-break order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.similarity import closest_keys
from formline.functions.text import similarity_score, token_sort_key
from formline.session import checkpointed

#: Acceptance threshold on the rounded score, and the unrounded ratio it needs.
ACCEPT_SCORE = 85
ACCEPT_RATIO = 84.5
#: Keys of each side that meet in one group.
SOURCE_BLOCK = 2_500
CANDIDATE_BLOCK = 100_000


def with_keys(df: DataFrame, name_col: str, key_col: str = "key") -> DataFrame:
    """Add the matching key of ``name_col``."""
    return df.withColumn(key_col, token_sort_key(name_col))


def best_key_pairs(
    src_keys: DataFrame,
    cand_keys: DataFrame,
    floor: float | None = None,
    source_block: int = SOURCE_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """For each source key, every candidate key reaching its best ratio.

    Returns ``(skey, ckey, ratio)``. With ``floor`` set, only pairs whose
    ratio is at least ``floor`` are looked for, and sources with none are
    left out (the accept-only path). Without it, every source gets its exact
    best, possibly 0 (then ``ckey`` is null: all candidates tie).
    """
    src = checkpointed(src_keys.select("key").distinct())
    cand = checkpointed(cand_keys.select("key").where("key != ''").distinct())
    # Identical keys have ratio 100, which nothing beats.
    exact = src.join(cand, "key").select(F.col("key").alias("skey"), F.col("key").alias("ckey"), F.lit(100.0).alias("ratio"))
    open_src = checkpointed(src.join(cand, "key", "left_anti"))

    rows = -(-open_src.count() // source_block) or 1
    columns = -(-cand.count() // candidate_block) or 1
    row, column = F.pmod(F.xxhash64("key"), F.lit(rows)), F.pmod(F.xxhash64("key"), F.lit(columns))
    asking = open_src.where("key != ''").select("key", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("_column"), row.alias("_row"))
    asked = cand.select("key", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_row"), column.alias("_column"))
    cell = (F.col("_row") * F.lit(columns) + F.col("_column")).alias("cell")

    def compare(sources: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = closest_keys(sources["key"].tolist(), candidates["key"].tolist(), floor or 0.0)
        return pd.DataFrame(found, columns=["skey", "ckey", "ratio"])

    # A fixed number of partitions: few bytes meet in a group, but much work.
    left, right = (side.select("key", cell).repartition(rows * columns, "cell").groupBy("cell") for side in (asking, asked))
    near = left.cogroup(right).applyInPandas(compare, "skey string, ckey string, ratio double")
    best = near.withColumn("_best", F.max("ratio").over(Window.partitionBy("skey"))).where("ratio = _best").drop("_best")
    out = exact.unionByName(best)
    if floor is None:
        out = checkpointed(out)
        rest = src.join(out.select(F.col("skey").alias("key")), "key", "left_anti")
        out = out.unionByName(rest.select(F.col("key").alias("skey"), F.lit(None).cast("string").alias("ckey"), F.lit(0.0).alias("ratio")))
    return out


def best_matches(
    sources: DataFrame,
    candidates: DataFrame,
    source_col: str,
    candidate_cols: Sequence[str],
    tiebreak: Sequence[str],
    candidate_name: str,
    floor: float | None = None,
) -> DataFrame:
    """Best candidate row per source name.

    ``sources`` holds ``source_col``; ``candidates`` holds ``candidate_name``
    and the other ``candidate_cols``. Returns ``source_col``, the candidate
    columns, ``similarity`` and ``match_score``. Among candidates reaching a
    source's best ratio, the smallest ``tiebreak`` tuple wins. When every
    candidate scores 0 (including an empty key), the first candidate overall
    in tie-break order is returned; with ``floor`` set such sources are left
    out. An empty candidate table gives null candidates.
    """
    # Stored, so that names are found and keyed once, and not again for each use or each row that repeats them.
    src = checkpointed(with_keys(sources.select(source_col).distinct(), source_col))
    cand = checkpointed(with_keys(candidates.select(*candidate_cols).distinct(), candidate_name))
    pairs = best_key_pairs(src.select("key"), cand.select("key"), floor=floor)
    tb = F.struct(*[F.col(c) for c in tiebreak])
    matched = (
        pairs.where(F.col("ckey").isNotNull())
        .join(cand.withColumnRenamed("key", "ckey"), "ckey")
        .groupBy("skey")
        .agg(F.first("ratio").alias("similarity"), F.min(F.struct(tb.alias("_tb"), *[F.col(c) for c in candidate_cols])).alias("_best"))
        .select("skey", "similarity", *[F.col(f"_best.{c}").alias(c) for c in candidate_cols])
    )
    if floor is None:
        first = cand.agg(F.min(F.struct(tb.alias("_tb"), *[F.col(c) for c in candidate_cols])).alias("_best")).select(
            *[F.col(f"_best.{c}").alias(c) for c in candidate_cols]
        )
        zeros = pairs.where(F.col("ckey").isNull()).select("skey", F.lit(0.0).alias("similarity")).crossJoin(F.broadcast(first))
        matched = matched.unionByName(zeros)
        out = src.withColumnRenamed("key", "skey").join(matched, "skey", "left")
    else:
        out = src.withColumnRenamed("key", "skey").join(matched, "skey", "inner")
    return out.select(
        source_col, *candidate_cols, F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        similarity_score(F.coalesce("similarity", F.lit(0.0))).alias("match_score"),
    )
