-- 5-minute series of '#orbitfest', zero-filled between its first and last window.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed) WHERE tag <> ''
), c AS (
  SELECT ms - ms % 300000 AS s, count(*) AS n FROM occ WHERE ms IS NOT NULL AND tag = '#orbitfest' GROUP BY 1
), r AS (SELECT unnest(range(min(s), max(s) + 1, 300000)) AS s FROM c)
SELECT make_timestamp(r.s * 1000) AS window_start, make_timestamp((r.s + 300000) * 1000) AS window_end,
       coalesce(c.n, 0) AS count
FROM r LEFT JOIN c USING (s)
