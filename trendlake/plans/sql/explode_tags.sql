-- One row per non-empty tag piece, with its event time (null when untimed).
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
)
SELECT make_timestamp(ms * 1000) AS event_time, tag AS hashtags FROM occ
