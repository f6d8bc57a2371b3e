-- Tags spelled in more than one ASCII letter case, with spellings and occurrences.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
), f AS (
  SELECT tag, translate(tag, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM occ
)
SELECT folded, count(DISTINCT tag) AS spellings, count(*) AS occurrences, list_sort(list(DISTINCT tag)) AS variants
FROM f GROUP BY folded HAVING count(DISTINCT tag) >= 2
