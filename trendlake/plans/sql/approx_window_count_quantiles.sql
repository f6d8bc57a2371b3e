-- Per tag: rows, and the counts at sorted positions ceil(0.5 n) and ceil(0.9 n).
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), l AS (SELECT hashtags, list_sort(list(count)) AS v FROM g WHERE grain_size = '5m' GROUP BY hashtags)
SELECT hashtags, len(v) AS n_windows, v[CAST(ceil(0.5 * len(v)) AS BIGINT)] AS p50,
       v[CAST(ceil(0.9 * len(v)) AS BIGINT)] AS p90
FROM l
