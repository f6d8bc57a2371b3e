-- Spells of use of each tag: a silence of more than 30 minutes starts a new one.
WITH timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
          AND TRY_CAST(timestamp_ms AS HUGEINT) <= 253402300799999
         THEN CAST(TRY_CAST(timestamp_ms AS HUGEINT) AS BIGINT) END AS ms
  FROM silver_posts
), occ AS (
  SELECT ms, tag FROM (SELECT ms, unnest(string_split(hashtags, ',')) AS tag FROM timed WHERE ms IS NOT NULL) WHERE tag <> ''
), begun AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY tag ORDER BY ms) > 1800000, true) AS fresh FROM occ
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY tag ORDER BY ms ROWS UNBOUNDED PRECEDING) AS spell FROM begun
)
SELECT tag AS hashtags, make_timestamp(min(ms) * 1000) AS spell_start, make_timestamp(max(ms) * 1000) AS spell_end, count(*) AS count
FROM numbered GROUP BY tag, spell
