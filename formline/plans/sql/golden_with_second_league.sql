-- The latest second-league season known before each golden row's date, with its mean score.
WITH scores AS (
    SELECT c.target_id AS player_id, n.season_id, n.scraped_at,
        n.pts_per_game * coalesce(w['PTS'], 0) + n.reb_per_game * coalesce(w['REB'], 0)
            + n.ast_per_game * coalesce(w['AST'], 0) + n.stl_per_game * coalesce(w['STL'], 0)
            + n.blk_per_game * coalesce(w['BLK'], 0) + n.tov_per_game * coalesce(w['TOV'], 0)
            + n.fg3m_per_game * w['FG3M'] AS league_fpts
    FROM (SELECT DISTINCT * FROM ({normalize_league_stats})) n
    JOIN ({link_player_names}) c ON c.source_name = n.player_name,
        (SELECT weights AS w FROM rulebooks WHERE name = 'standard_default')
),
ranked AS (
    SELECT g.player_id, g.game_id, g.game_date, s.season_id, s.league_fpts,
        max(s.season_id) OVER (PARTITION BY g.player_id, g.game_id) AS latest
    FROM ({golden_table}) g
    LEFT JOIN scores s ON s.player_id = g.player_id AND s.league_fpts IS NOT NULL
        AND s.scraped_at < CAST(g.game_date AS TIMESTAMP)
)
SELECT player_id, game_id, game_date, latest AS second_league_season, avg(league_fpts) AS second_league_fpts
FROM ranked WHERE season_id IS NOT DISTINCT FROM latest GROUP BY ALL
