-- Top ten tags by their highest 5-minute window count in silver, ties by tag.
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
SELECT tag AS hashtags, max(n) AS counts FROM w GROUP BY tag ORDER BY counts DESC, hashtags LIMIT 10
