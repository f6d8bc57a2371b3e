-- Closed 5-minute windows: those ending at or before the latest tagged event time minus 5 minutes.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
), t AS (SELECT * FROM occ WHERE ms IS NOT NULL)
SELECT make_timestamp((ms - ms % 300000) * 1000) AS window_start,
       make_timestamp((ms - ms % 300000 + 300000) * 1000) AS window_end,
       tag AS hashtags, count(*) AS count, '5m' AS grain_size
FROM t GROUP BY ms - ms % 300000, tag
HAVING ms - ms % 300000 + 300000 <= (SELECT max(ms) FROM t) - 300000
