-- Per tag: first 5-minute window holding it, its count there, and its total.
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
), f AS (SELECT tag, min(s) AS s FROM w GROUP BY tag)
SELECT w.tag AS hashtags, make_timestamp(f.s * 1000) AS first_start,
       max(CASE WHEN w.s = f.s THEN w.n END) AS first_count, CAST(sum(w.n) AS BIGINT) AS total
FROM w JOIN f USING (tag) GROUP BY w.tag, f.s
