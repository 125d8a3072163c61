-- Player-games whose score differs between the first and the latest fetch.
WITH versions AS (
    SELECT l.player_id, l.game_id, l.scraped_at, l.pts, {score_expr} AS score
    FROM game_logs l, (SELECT weights FROM rulebooks WHERE name = 'standard_default') r
    WHERE l.player_id IS NOT NULL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id, game_id
            ORDER BY scraped_at, pts DESC NULLS LAST, score DESC NULLS LAST) AS from_start,
        row_number() OVER (PARTITION BY player_id, game_id
            ORDER BY scraped_at DESC, pts DESC NULLS LAST, score DESC NULLS LAST) AS from_end
    FROM versions
)
SELECT a.player_id, a.game_id, a.scraped_at AS first_scraped_at, b.scraped_at AS last_scraped_at,
    a.score AS first_score, b.score AS last_score, b.score - a.score AS change
FROM ranked a JOIN ranked b
    ON a.player_id = b.player_id AND a.game_id IS NOT DISTINCT FROM b.game_id AND a.from_start = 1 AND b.from_end = 1
WHERE a.score IS DISTINCT FROM b.score
