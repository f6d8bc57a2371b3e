-- Top ten ASCII-case-folded tags by peak window count, with their spelling counts.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), s AS (
  SELECT ws, hashtags, max(count) AS c FROM g WHERE grain_size = '5m' GROUP BY 1, 2
), f AS (
  SELECT ws, translate(hashtags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, hashtags, c FROM s
), w AS (SELECT ws, folded, sum(c) AS c FROM f GROUP BY 1, 2)
SELECT w.folded AS hashtags, CAST(max(w.c) AS BIGINT) AS counts,
       (SELECT count(DISTINCT hashtags) FROM f WHERE f.folded = w.folded) AS spellings
FROM w GROUP BY w.folded ORDER BY counts DESC, hashtags LIMIT 10
