-- Per tag and 5-minute window holding it: count, previous window's count (0 if none), change.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
), w AS (
  SELECT ms - ms % 300000 AS s, tag, count(*) AS n FROM occ WHERE ms IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp(w.s * 1000) AS window_start, make_timestamp((w.s + 300000) * 1000) AS window_end,
       w.tag AS hashtags, w.n AS count, coalesce(p.n, 0) AS previous_count, w.n - coalesce(p.n, 0) AS change
FROM w LEFT JOIN w AS p ON p.tag = w.tag AND p.s = w.s - 300000
