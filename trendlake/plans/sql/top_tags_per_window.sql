-- Per 5-minute window, the three most-used tags, ties by tag.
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
), r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, tag) AS rk FROM w)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 300000) * 1000) AS window_end,
       CAST(rk AS INTEGER) AS rank, tag AS hashtags, n AS count
FROM r WHERE rk <= 3
