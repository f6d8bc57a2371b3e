-- Posts, tagged posts and tag occurrences per 5-minute window of timed silver rows.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
)
SELECT make_timestamp((ms - ms % 300000) * 1000) AS window_start,
       make_timestamp((ms - ms % 300000 + 300000) * 1000) AS window_end,
       count(*) AS posts,
       count(*) FILTER (WHERE hashtags <> '') AS tagged_posts,
       CAST(sum(len(list_filter(string_split(hashtags, ','), lambda x: x <> ''))) AS BIGINT) AS tag_occurrences
FROM timed WHERE ms IS NOT NULL GROUP BY 1, 2
