"""Mixing sources to target weights by exact word budgets.

Every row gets a hash-random key. Within a source, rows are taken in key order
until the source's budget is used up, in several epochs where the budget exceeds
the source. The position of a row comes from distributed prefix sums: keys fall
into ranges, the ranges' totals give each range its start, and only the rows of
one range are summed up in order. A source of any size spreads over all ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.session import checkpointed

#: White space that separates words.
SPACES = r"\x20\x09-\x0D"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No row is taken more often than this.
MAX_EPOCHS = 3
#: Key ranges of each source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets by weight that add up to all sizes, none above ``max_epochs`` times its source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. What a source
    cannot take is shared among the others by weight, so every target is the
    smaller of its cap and its weight times one common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") + 1).cast("int"))
    capped = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("cap"))
    # Sources fill up in the order of cap by weight; the common level is the highest that this order gives.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - (F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    sharing = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levelled = capped.withColumn("level", left / sharing)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everyone))
    return levelled.select("source", "source_size", target.alias("target"))


def mixed(
    rows: DataFrame,
    key: str = "doc_id",
    weights: Sequence[int] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have ``source`` and ``size``.

    ``taken`` counts the words that the mix takes from a row, all epochs together.
    A source's taken words add up to its target, rounded down; the row on the cut
    gives only its first words. Null sources form a source of their own, which
    comes last. Empty rows take nothing. Rows that repeat, key and all, are
    separate rows next to each other in the order.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col("size"))
    keyed = rows.withColumns(
        {
            "_name": F.coalesce("source", F.lit("")),
            "_unnamed": F.col("source").isNull(),
            "_order": order,
            "_range": F.pmod(F.shiftright(order, 40), F.lit(RANGES)),
        }
    )
    place = ["_name", "_unnamed", "_range"]
    ranges = checkpointed(keyed.groupBy(*place).agg(F.sum("size").alias("_range_size")))
    source = F.when(~F.col("_unnamed"), F.col("_name")).alias("source")
    sizes = ranges.groupBy("_name", "_unnamed").agg(F.sum("_range_size").alias("source_size"))
    targets = source_targets(sizes.select(source, "source_size"), weights, max_epochs).select(
        F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_unnamed"), "source_size", "target"
    )
    before = Window.partitionBy("_name", "_unnamed").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*place, F.coalesce(F.sum("_range_size").over(before), F.lit(0)).alias("_range_start"))
    placed = keyed.join(starts.join(targets, ["_name", "_unnamed"]), place)

    within = Window.partitionBy(*place).orderBy("_order", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_range_start") + F.sum("size").over(within) - F.col("size")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - start))
    taken = (epochs * F.col("size") + last).cast("long")
    return placed.withColumn("taken", taken).select(*rows.columns, "source_size", "target", "taken")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, sources weighted 1, 2, 3."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed(sized).select("doc_id", "size", "source_size", "target", "taken")
