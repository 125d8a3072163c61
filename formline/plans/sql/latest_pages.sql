-- Per url: the latest fetch (larger page id on a tie) and the url's fetch count.
SELECT url, page_id, season_id, fetched_at, fetches
FROM (
    SELECT url, page_id, season_id, fetched_at, count(*) OVER (PARTITION BY url) AS fetches,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM stat_pages
) WHERE rn = 1
