"""Approximate profiles against exact answers, within their stated error."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from formline.jobs import profiles
from formline.plans import sql as job_sql

from oracle import duck


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_counts_within_two_percent(spark, tables_dir):
    exact = {
        r[0]: r[1:]
        for r in duck(tables_dir).sql(
            "SELECT season_id, count(DISTINCT player_id), count(DISTINCT team_abbreviation), count(*) "
            "FROM game_logs GROUP BY season_id"
        ).fetchall()
    }
    got = {r["season_id"]: r for r in profiles.approx_distinct_players(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for season, (players, teams, rows) in exact.items():
        assert abs(got[season]["players"] - players) <= 0.02 * players
        assert abs(got[season]["teams"] - teams) <= 0.02 * teams
        assert got[season]["rows"] == rows


def test_quantile_ranks_within_one_percent(spark, tables_dir):
    scores: dict[int, list[float]] = {}
    sql = f"SELECT season, fantasy_pts FROM ({job_sql.sql('scored_logs')}) WHERE fantasy_pts IS NOT NULL"
    for season, v in duck(tables_dir).sql(sql).fetchall():
        scores.setdefault(season, []).append(float(v))
    for vals in scores.values():
        vals.sort()
    rows = profiles.approx_score_quantiles(spark, tables_dir).collect()
    assert {(r["season"], r["q"]) for r in rows} == {(s, q) for s in scores for q in profiles.QUANTILES}
    for r in rows:
        vals = scores[r["season"]]
        n = len(vals)
        assert r["n"] == n
        lo = bisect.bisect_left(vals, r["value"]) + 1
        hi = bisect.bisect_right(vals, r["value"])
        assert lo <= hi, "the value must be a score from the data"
        target = math.ceil(r["q"] * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
