WITH counts AS (
    SELECT hashtags, "window"."start" AS window_start, max("count") AS n
    FROM gold_counts WHERE grain_size = '5m' GROUP BY 1, 2
), medians AS (
    SELECT hashtags, CAST(median(n) AS DOUBLE) AS median_count FROM counts GROUP BY hashtags
)
SELECT c.hashtags, c.window_start, c.window_start + INTERVAL 5 MINUTE AS window_end, c.n AS "count", m.median_count
FROM counts c JOIN medians m ON c.hashtags = m.hashtags
WHERE c.n > 3 * m.median_count
