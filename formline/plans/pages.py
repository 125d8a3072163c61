"""From stored stats pages to league stats rows.

Each page's tables are listed, the player stats table is chosen (the first
whose header names PLAYER and GP, else the one with most body rows), and its
cells become typed rows normalised like the landed league table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.text import trim_names
from formline.plans.league import per_game_values
from formline.sources.html import flattened_names

REQUIRED_HEADERS = ("PLAYER", "GP")

#: Header (last '_' part, upper case) to output column and type.
PAGE_COLUMNS = {
    "PLAYER": ("player_name", "string"),
    "GP": ("games_played", "bigint"),
    "PTS": ("pts", "double"),
    "REB": ("reb", "double"),
    "AST": ("ast", "double"),
    "STL": ("stl", "double"),
    "BLK": ("blk", "double"),
    "TO": ("tov", "double"),
    "3PM": ("fg3m", "double"),
}


def _has_required(names: Column) -> Column:
    upper = F.transform(names, lambda x: F.upper(F.trim(x)))
    cond = F.lit(True)
    for h in REQUIRED_HEADERS:
        cond = cond & F.array_contains(upper, h)
    return F.coalesce(cond, F.lit(False))


def _choose(tables: DataFrame, matched: Column) -> DataFrame:
    """Per page, the first matching table, else the largest (earliest on a tie)."""
    key = F.struct(
        F.when(matched, 0).otherwise(1).alias("_m"),
        F.when(matched, F.lit(0)).otherwise(-F.col("n_rows")).alias("_size"),
        F.col("table_index").alias("_idx"),
    )
    best = tables.withColumn("matched", matched).groupBy("page_id").agg(
        F.min(F.struct(key.alias("_k"), "table_index", "matched", "n_rows")).alias("_b")
    )
    return best.select("page_id", "_b.table_index", "_b.matched", "_b.n_rows")


def select_stats_table(tables: DataFrame) -> DataFrame:
    """``(page_id, table_index, matched, n_rows)``; the test uses the last header row as stored."""
    last = F.coalesce(F.try_element_at(F.col("header"), F.lit(-1)), F.array().cast("array<string>"))
    return _choose(tables, _has_required(last))


def flatten_headers(tables: DataFrame) -> DataFrame:
    """One row per table column: ``(page_id, table_index, column_index, name)``."""
    return tables.select(
        "page_id", "table_index", F.posexplode(flattened_names()).alias("column_index", "name")
    ).select("page_id", "table_index", F.col("column_index").cast("int"), "name")


def extract_page_stats(tables: DataFrame, pages: DataFrame) -> DataFrame:
    """Cells of each page's chosen table: ``(page_id, season_id, row_number, column_index, header, value)``.

    The table is chosen on its flattened names. Values are trimmed, empty ones null.
    """
    named = tables.withColumn("names", flattened_names())
    chosen = _choose(named, _has_required(F.col("names"))).select("page_id", "table_index")
    picked = named.join(chosen, ["page_id", "table_index"]).join(
        pages.select("page_id", "season_id"), "page_id"
    )
    rows = picked.select(
        "page_id", "season_id", "names", F.posexplode("rows").alias("_r", "_cells")
    )
    cells = rows.select(
        "page_id", "season_id", (F.col("_r") + 1).cast("int").alias("row_number"), "names",
        F.posexplode("_cells").alias("column_index", "_v"),
    )
    value = trim_names("_v")
    return cells.select(
        "page_id", "season_id", "row_number", F.col("column_index").cast("int"),
        F.try_element_at(F.col("names"), F.col("column_index") + 1).alias("header"),
        F.when(value != "", value).alias("value"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: the latest fetch (larger page id on a tie) and the url's fetch count."""
    agg = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "season_id")).alias("_b"), F.count(F.lit(1)).alias("fetches")
    )
    return agg.select("url", "_b.page_id", "_b.season_id", "_b.fetched_at", "fetches")


def typed_rows(cells: DataFrame) -> DataFrame:
    """One row per ``(page_id, row_number)`` with the page's season and the columns of ``PAGE_COLUMNS``."""
    suffix = F.upper(F.trim(F.element_at(F.split(F.col("header"), "_"), -1)))
    aggs = []
    for h, (name, typ) in PAGE_COLUMNS.items():
        aggs.append(F.max(F.when(suffix == F.lit(h), F.col("value"))).alias(f"_{name}"))
    wide = cells.groupBy("page_id", "row_number", "season_id").agg(*aggs)
    cols = []
    for h, (name, typ) in PAGE_COLUMNS.items():
        raw = F.col(f"_{name}")
        if typ == "string":
            cols.append(trim_names(raw).alias(name))
        else:
            cols.append(F.expr(f"try_cast(`_{name}` AS {typ})").alias(name))
    return wide.select("page_id", "row_number", "season_id", *cols)


def league_stats_from_cells(cells: DataFrame) -> DataFrame:
    """Typed rows with totals flag and points per game."""
    out = per_game_values(typed_rows(cells), {"pts": "pts"}, "games_played")
    return out.select(
        "page_id", "row_number", "season_id", "player_name", "games_played", "pts", "reb", "ast", "stl", "blk",
        "tov", "fg3m", "is_totals", "pts_per_game",
    )
