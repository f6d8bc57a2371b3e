-- 5-minute windows that end after the latest tagged post less five minutes.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed WHERE ms IS NOT NULL) WHERE tag <> ''
)
SELECT make_timestamp((ms - ms % 300000) * 1000) AS window_start,
       make_timestamp((ms - ms % 300000 + 300000) * 1000) AS window_end,
       tag AS hashtags, count(*) AS count
FROM occ WHERE ms - ms % 300000 + 300000 > (SELECT max(ms) FROM occ) - 300000 GROUP BY 1, 2, 3
