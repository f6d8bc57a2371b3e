-- Occurrences per tag and UTC day of event time.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
)
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, tag AS hashtags, count(*) AS occurrences
FROM occ WHERE ms IS NOT NULL GROUP BY 1, 2
