-- Per created_at (null included): rows, blank, untimed, tagged and repeated rows.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
)
SELECT created_at, count(*) AS rows,
  count(*) FILTER (WHERE timestamp_ms IS NULL AND text = '' AND location = '' AND hashtags = '') AS blank_rows,
  count(*) FILTER (WHERE ms IS NULL) AS untimed_rows,
  count(*) FILTER (WHERE hashtags <> '') AS tagged_rows,
  count(*) - count(DISTINCT (timestamp_ms, created_at, text, location, hashtags)) AS repeated_rows
FROM timed GROUP BY created_at
