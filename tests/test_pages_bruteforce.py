"""Page extraction on the stored pages against a plain-Python restatement of the rules."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from formline.jobs import league
from formline.plans import sql as job_sql
from formline.plans import second_league
from formline.sources.html import parse_tables

from oracle import duck

_SPACE = re.compile(r"^\s+|\s+$")


def _flat_names(header, spans):
    if not header:
        return []
    expanded = [[t for t, k in zip(row, sp) for _ in range(k or 1)] for row, sp in zip(header, spans)]
    names = []
    for j in range(len(expanded[-1])):
        parts = [row[j] for row in expanded if j < len(row) and row[j] is not None and row[j].strip() != ""]
        names.append("_".join(parts).strip())
    return names


def _expected(pages: pd.DataFrame):
    out = {}
    for page_id, season_id, html in zip(pages["page_id"], pages["season_id"], pages["html"]):
        tables = parse_tables(html)
        if not tables:
            continue
        named = [(_flat_names(h, s), body) for h, s, body in tables]
        chosen = None
        for names, body in named:
            upper = {n.strip().upper() for n in names}
            if {"PLAYER", "GP"} <= upper:
                chosen = (names, body)
                break
        if chosen is None:
            chosen = max(named, key=lambda t: len(t[1]))  # max keeps the earliest on a tie
        names, body = chosen
        for r, cells in enumerate(body, 1):
            for c, v in enumerate(cells):
                v = _SPACE.sub("", v) if v is not None else None
                out[(int(page_id), r, c)] = (
                    int(season_id), names[c] if c < len(names) else None, v if v else None
                )
    return out


def test_extract_page_stats_matches_plain_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, folder)
        pages = pd.read_parquet(os.path.join(tables_dir, "stat_pages.parquet"))
        want = _expected(pages)
        got = {
            (r["page_id"], r["row_number"], r["column_index"]): (r["season_id"], r["header"], r["value"])
            for r in league.extract_page_stats(spark, tables_dir).collect()
        }
        assert got == want
        assert any(h and "_" in h for _, h, _ in want.values()) or folder == "odd"


_INT = re.compile(r"^[+-]?\d+$")
_NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
_FIELDS = {"PLAYER": "player_name", "GP": "games_played", "PTS": "pts", "REB": "reb", "AST": "ast",
           "STL": "stl", "BLK": "blk", "TO": "tov", "3PM": "fg3m"}


def _typed(cells):
    rows = {}
    for (page_id, r, _c), (season_id, header, value) in cells.items():
        row = rows.setdefault((page_id, r), {"season_id": season_id})
        field = _FIELDS.get((header or "").split("_")[-1].strip().upper())
        if field and value is not None:
            row[field] = max(row.get(field, value), value)
    out = {}
    for key, row in rows.items():
        t = {"season_id": row["season_id"], "player_name": row.get("player_name")}
        gp = row.get("games_played")
        t["games_played"] = int(gp) if gp is not None and _INT.match(gp) else None
        for f in ("pts", "reb", "ast", "stl", "blk", "tov", "fg3m"):
            v = row.get(f)
            t[f] = float(v) if v is not None and _NUM.match(v) else None
        out[key] = t
    by_season = {}
    for t in out.values():
        if t["pts"] is not None:
            by_season.setdefault(t["season_id"], []).append(t["pts"])
    totals = {s: sum(v) / len(v) > 40 for s, v in by_season.items()}
    for t in out.values():
        t["is_totals"] = totals.get(t["season_id"], False)
        gp, pts = t["games_played"], t["pts"]
        if pts is None or not gp:
            t["pts_per_game"] = None
        else:
            t["pts_per_game"] = pts / gp if t["is_totals"] else pts
    return out


def test_league_stats_from_pages_matches_plain_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, folder)
        pages = pd.read_parquet(os.path.join(tables_dir, "stat_pages.parquet"))
        want = _typed(_expected(pages))
        fields = ["season_id", "player_name", "games_played", "pts", "reb", "ast", "stl", "blk", "tov", "fg3m",
                  "is_totals", "pts_per_game"]
        got = {}
        for r in league.league_stats_from_pages(spark, tables_dir).collect():
            got[(r["page_id"], r["row_number"])] = {
                f: (round(r[f], 9) if isinstance(r[f], float) else r[f]) for f in fields
            }
        want = {k: {f: (round(v[f], 9) if isinstance(v[f], float) else v[f]) for f in fields} for k, v in want.items()}
        assert got == want


_STATS = ("pts", "reb", "ast", "stl", "blk", "tov", "fg3m")


def _history(tables_dir):
    """The history by plain Python; names are linked by the SQL of the crosswalk."""
    pages = pd.read_parquet(os.path.join(tables_dir, "stat_pages.parquet"))
    latest = pages.sort_values(["fetched_at", "page_id"]).drop_duplicates("url", keep="last")
    fetched = dict(zip(latest["page_id"], latest["fetched_at"]))
    by_page = defaultdict(list)
    for (page_id, _), row in _typed(_expected(latest)).items():
        by_page[page_id].append(row)
    rows = []
    for page_id, group in by_page.items():
        points = [r["pts"] for r in group if r["pts"] is not None]
        totals = bool(points) and sum(points) / len(points) > 40
        for r in group:
            games = r["games_played"]
            values = [None if r[s] is None or not games else r[s] / games if totals else r[s] for s in _STATS]
            if r["pts"] is not None:
                rows.append((r["player_name"], r["season_id"], fetched[page_id], values))
    con = duck(tables_dir)
    per_game = ", ".join(f"{s}_per_game" for s in _STATS)
    landed = con.sql(f"SELECT player_name, season_id, scraped_at, {per_game} FROM (SELECT DISTINCT * FROM ({job_sql.sql('normalize_league_stats')})) WHERE pts IS NOT NULL")
    rows += [(name, season, pd.Timestamp(at), list(values)) for name, season, at, *values in landed.fetchall()]
    names = pd.DataFrame({"player": sorted({r[0] for r in rows if r[0]})})
    con.execute("DROP VIEW league_stats")
    con.register("league_stats", names)
    ids = {r[0]: r[2] for r in con.sql(job_sql.sql("link_player_names")).fetchall()}
    grouped = defaultdict(list)
    for name, season, at, values in rows:
        if name in ids:
            grouped[ids[name], season].append((at, values))
    out = {}
    for key, members in grouped.items():
        columns = [[v for v in column if v is not None] for column in zip(*(values for _, values in members))]
        out[key] = (len(members), *(round(sum(c) / len(c), 6) if c else None for c in columns), max(at for at, _ in members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_league_history_matches_plain_python(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    got = league.second_league_history(spark, tables_dir).collect()
    found = {
        (r["player_id"], r["season_id"]): (r["stat_rows"], *(None if r[f"{s}_per_game"] is None else round(r[f"{s}_per_game"], 6) for s in _STATS), pd.Timestamp(r["known_at"]))
        for r in got
    }
    assert len(found) == len(got) and {season for _, season in found} >= {2022, 2023, 2024, 2025}
    assert found == _history(tables_dir)


def test_a_page_fetched_again_adds_no_rows(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "stat_pages.parquet"))
    again = pages.selectExpr("page_id + 1000000 AS page_id", "url", "season_id", "fetched_at + INTERVAL 1 DAY AS fetched_at", "html")
    rows = lambda stored: sorted(map(str, second_league.archived_rows(stored).drop("known_at").collect()))
    assert rows(pages) == rows(pages.unionByName(again)) != []
