-- Millisecond text as event time and UTC date; null when not a valid count.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
)
SELECT timestamp_ms, make_timestamp(ms * 1000) AS event_time, CAST(make_timestamp(ms * 1000) AS DATE) AS event_date
FROM timed
