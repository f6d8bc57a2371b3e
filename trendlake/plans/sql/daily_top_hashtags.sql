-- Per UTC day, the ten tags with the highest 5m window count, ties by tag.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), p AS (
  SELECT CAST(ws AS DATE) AS day, hashtags, max(count) AS counts FROM g WHERE grain_size = '5m' GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY counts DESC, hashtags) AS rk FROM p)
SELECT day, CAST(rk AS INTEGER) AS rank, hashtags, counts FROM r WHERE rk <= 10
