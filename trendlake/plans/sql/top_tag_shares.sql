-- The ten highest-peak tags with their share of the summed peaks.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), top AS (
  SELECT hashtags, max(count) AS counts FROM g WHERE grain_size = '5m'
  GROUP BY hashtags ORDER BY counts DESC, hashtags LIMIT 10
)
SELECT hashtags, counts, counts / sum(counts) OVER () AS share FROM top
