"""Prior-games features over each entity's own ordered history.

Every feature looks only at rows strictly before the current one in the
entity's order ``(time, tiebreak...)``: rest since the previous row, the
previous value, means over the last ``n`` rows, the mean over all earlier rows
and over earlier rows of the same season, and the entity's row count.

Two physical strategies give the same rows:

``window``
    Native window functions over ``Window.partitionBy(entity)``: one hash
    shuffle on the entity, every feature sharing it. Each entity's history is
    sorted inside one task, which is right while no entity is huge.

``chunked``
    For skewed data, where one entity may hold a large share of all rows. The
    rows are range-partitioned on ``(entity, time, tiebreak...)``, so Spark's
    sampled range boundaries cut a hot entity's history into many contiguous
    chunks. Windows then run per ``(entity, chunk)``; each chunk gets the
    state it needs from the chunks before it (the last ``max(sizes)`` rows and
    running sums and counts) from small per-chunk summaries, joined back on
    ``(entity, chunk)``, the key the windowed rows are already partitioned
    by. The windowed rows are checkpointed so chunk ids stay fixed across
    the branches and after an executor loss.

``auto`` (default) counts rows per entity (a partial aggregate on the entity
column alone) and picks ``chunked`` only when some entity exceeds
``max_group_rows``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.session import checkpointed, dealt

#: Rows of one entity above which ``auto`` switches to the chunked strategy.
DEFAULT_MAX_GROUP_ROWS = 5_000_000


@dataclass(frozen=True)
class PriorSpec:
    """Which prior-row features to add, and under which names (None skips one)."""

    entity: str = "player_id"
    order: Sequence[str] = ("game_date", "game_id")
    value: str | None = "fantasy_pts"
    time: str | None = "game_date"
    season: str | None = "season"
    rest_col: str | None = None
    rest_default: int = 7
    last_col: str | None = None
    rolling: Mapping[int, str] = field(default_factory=dict)
    history_col: str | None = None
    season_col: str | None = None
    count_col: str | None = None
    index_col: str | None = None


def rows_per_key(df: DataFrame, key: str) -> tuple[int, int]:
    """Largest number of rows sharing one non-null ``key`` value, and that of all such rows (0 when empty)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    most, rows = counts.agg(F.max("count"), F.sum("count")).first()
    return int(most or 0), int(rows or 0)


def max_rows_per_key(df: DataFrame, key: str) -> int:
    """Largest number of rows sharing one non-null ``key`` value (0 when empty)."""
    return rows_per_key(df, key)[0]


def add_prior_features(
    df: DataFrame,
    spec: PriorSpec,
    strategy: str = "auto",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    size_probe: DataFrame | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Add the features of ``spec`` to every row of ``df``.

    ``size_probe`` is a cheaper frame with the same entity column (for
    example the raw rows before de-duplication) on which ``auto`` measures the
    largest entity; by default ``df`` itself is measured.
    """
    if strategy == "auto":
        probe = size_probe if size_probe is not None else df
        most, rows = rows_per_key(probe, spec.entity)
        strategy = "chunked" if most > max_group_rows else "window"
        if strategy == "window":
            df = dealt(df, spec.entity, rows=rows)
    if strategy == "window":
        return _window_features(df, spec)
    if strategy == "chunked":
        return _chunked_features(df, spec, chunks)
    raise ValueError(f"unknown strategy: {strategy!r}")


def _order_cols(spec: PriorSpec) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in spec.order]


def _window_features(df: DataFrame, spec: PriorSpec) -> DataFrame:
    w = Window.partitionBy(spec.entity).orderBy(*_order_cols(spec))
    v = F.col(spec.value).cast("double") if spec.value else None
    cols: dict[str, Column] = {}
    if spec.rest_col:
        prev = F.lag(spec.time).over(w)
        cols[spec.rest_col] = F.coalesce(F.datediff(F.col(spec.time), prev), F.lit(spec.rest_default))
    if spec.last_col:
        cols[spec.last_col] = F.lag(v).over(w)
    for n, name in spec.rolling.items():
        cols[name] = F.avg(v).over(w.rowsBetween(-int(n), -1))
    if spec.history_col:
        cols[spec.history_col] = F.avg(v).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if spec.season_col:
        ws = Window.partitionBy(spec.entity, spec.season).orderBy(*_order_cols(spec))
        cols[spec.season_col] = F.avg(v).over(ws.rowsBetween(Window.unboundedPreceding, -1))
    if spec.count_col:
        cols[spec.count_col] = F.count(F.lit(1)).over(Window.partitionBy(spec.entity))
    if spec.index_col:
        cols[spec.index_col] = F.row_number().over(w) - 1
    return df.withColumns(cols)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _chunked_features(df: DataFrame, spec: PriorSpec, chunks: int | None) -> DataFrame:
    spark = df.sparkSession
    n_chunks = int(chunks or int(spark.conf.get("spark.sql.shuffle.partitions")))
    ent = spec.entity
    k = max([1] + [int(n) for n in spec.rolling])
    v = F.col("_v")
    base = df.withColumn("_v", F.col(spec.value).cast("double") if spec.value else F.lit(None).cast("double"))
    if spec.time is None:
        base = base.withColumn("_t", F.lit(None).cast("date"))
    else:
        base = base.withColumn("_t", F.col(spec.time))
    if spec.season is None:
        base = base.withColumn("_s", F.lit(0))
    else:
        base = base.withColumn("_s", F.col(spec.season))

    ranged = base.repartitionByRange(n_chunks, *[F.col(ent)] + _order_cols(spec)).withColumn(
        "_chunk", F.spark_partition_id()
    )
    wl = Window.partitionBy(ent, "_chunk").orderBy(*_order_cols(spec))
    wls = Window.partitionBy(ent, "_chunk", "_s").orderBy(*_order_cols(spec))
    local: dict[str, Column] = {
        "_i": F.row_number().over(wl) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy(ent, "_chunk")),
        "_lt": F.lag("_t").over(wl),
        "_lv": F.lag(v).over(wl),
        "_hs": F.coalesce(F.sum(v).over(wl.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_hc": F.count(v).over(wl.rowsBetween(Window.unboundedPreceding, -1)),
        "_ss": F.coalesce(F.sum(v).over(wls.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_sc": F.count(v).over(wls.rowsBetween(Window.unboundedPreceding, -1)),
    }
    for n in spec.rolling:
        local[f"_rs{n}"] = F.coalesce(F.sum(v).over(wl.rowsBetween(-int(n), -1)), F.lit(0.0))
        local[f"_rc{n}"] = F.count(v).over(wl.rowsBetween(-int(n), -1))
    windowed = checkpointed(ranged.withColumns(local))

    # Per-chunk summaries: totals, and the last k rows in order.
    per_chunk = windowed.groupBy(ent, "_chunk").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("_vs"),
        F.count(v).alias("_vc"),
        F.sort_array(
            F.collect_list(F.when(F.col("_i") >= F.col("_n") - k, F.struct("_i", "_t", "_v")))
        ).alias("_tail"),
    )
    we = Window.partitionBy(ent).orderBy("_chunk")
    before = we.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        ent,
        "_chunk",
        F.coalesce(F.sum("_vs").over(before), F.lit(0.0)).alias("_cvs"),
        F.coalesce(F.sum("_vc").over(before), F.lit(0)).alias("_cvc"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_crows"),
        F.sum("_rows").over(Window.partitionBy(ent)).alias("_total"),
        F.flatten(
            F.coalesce(
                F.collect_list(F.col("_tail")).over(we.rowsBetween(-k, -1)),
                F.array().cast("array<array<struct<_i:int,_t:date,_v:double>>>"),
            )
        ).alias("_prev"),
    ).withColumn(
        "_prev",
        F.expr(f"slice(_prev, greatest(size(_prev) - {k} + 1, 1), {k})"),
    )
    per_season = windowed.groupBy(ent, "_chunk", "_s").agg(
        F.coalesce(F.sum(v), F.lit(0.0)).alias("_svs"), F.count(v).alias("_svc")
    )
    ws_c = Window.partitionBy(ent, "_s").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    season_carry = per_season.select(
        ent,
        "_chunk",
        "_s",
        F.coalesce(F.sum("_svs").over(ws_c), F.lit(0.0)).alias("_csvs"),
        F.coalesce(F.sum("_svc").over(ws_c), F.lit(0)).alias("_csvc"),
    )
    season_map = season_carry.groupBy(ent, "_chunk").agg(
        F.map_from_entries(F.collect_list(F.struct("_s", F.struct("_csvs", "_csvc")))).alias("_smap")
    )
    state = carry.join(season_map, [ent, "_chunk"], "left")
    joined = windowed.join(state, [ent, "_chunk"], "left")

    prev_last = F.try_element_at(F.col("_prev"), F.lit(-1))
    first = (F.col("_i") == 0) & (F.size("_prev") > 0)
    out: dict[str, Column] = {}
    if spec.rest_col:
        prev_t = F.when(F.col("_i") == 0, prev_last["_t"]).otherwise(F.col("_lt"))
        out[spec.rest_col] = F.coalesce(F.datediff(F.col("_t"), prev_t), F.lit(spec.rest_default))
    if spec.last_col:
        out[spec.last_col] = F.when(first, prev_last["_v"]).when(F.col("_i") == 0, F.lit(None)).otherwise(F.col("_lv"))
    for n, name in spec.rolling.items():
        need = F.greatest(F.lit(int(n)) - F.col("_i"), F.lit(0))
        take = F.least(need, F.size("_prev"))
        halo = F.when(take > 0, F.slice("_prev", F.size("_prev") - take + 1, take)).otherwise(
            F.array().cast("array<struct<_i:int,_t:date,_v:double>>")
        )
        hs = F.aggregate(halo, F.lit(0.0), lambda acc, x: acc + F.coalesce(x["_v"], F.lit(0.0)))
        hc = F.size(F.filter(halo, lambda x: x["_v"].isNotNull()))
        out[name] = _ratio(F.col(f"_rs{n}") + hs, F.col(f"_rc{n}") + hc)
    if spec.history_col:
        out[spec.history_col] = _ratio(F.col("_hs") + F.col("_cvs"), F.col("_hc") + F.col("_cvc"))
    if spec.season_col:
        sc = F.try_element_at(F.col("_smap"), F.col("_s"))
        out[spec.season_col] = _ratio(
            F.col("_ss") + F.coalesce(sc["_csvs"], F.lit(0.0)),
            F.col("_sc") + F.coalesce(sc["_csvc"], F.lit(0)),
        )
    if spec.count_col:
        out[spec.count_col] = F.col("_total")
    if spec.index_col:
        out[spec.index_col] = F.col("_i") + F.col("_crows")
    return joined.withColumns(out).select(*df.columns, *out.keys())
