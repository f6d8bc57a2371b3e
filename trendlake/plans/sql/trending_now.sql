-- The ten tags with the highest score when an occurrence loses half its weight every hour.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed WHERE ms IS NOT NULL) WHERE tag <> ''
), scores AS (
  SELECT tag AS hashtags, round(sum(pow(2.0, (ms - (SELECT max(ms) FROM occ)) / 3600000.0)), 6) AS score FROM occ GROUP BY tag
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, hashtags) AS INT) AS rank, hashtags, score
FROM scores ORDER BY score DESC, hashtags LIMIT 10
