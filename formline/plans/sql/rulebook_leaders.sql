-- Top ten players per rulebook and season by mean score, among players with 10+ scores.
WITH s AS (
    SELECT r.name AS rulebook, l.player_id, year(l.game_date) AS season, {score_expr} AS score
    FROM ({landed_logs}) l, rulebooks r
),
p AS (
    SELECT rulebook, season, player_id, count(score) AS games, avg(score) AS mean_score
    FROM s GROUP BY ALL HAVING count(score) >= 10
)
SELECT rulebook, season, CAST(rank AS INTEGER) AS rank, player_id, mean_score, games FROM (
    SELECT *, row_number() OVER (PARTITION BY rulebook, season ORDER BY mean_score DESC, player_id) AS rank FROM p
) WHERE rank <= 10
