-- Each tag's largest count in the 5m grain of gold.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
)
SELECT hashtags, max(count) AS counts FROM g WHERE grain_size = '5m' GROUP BY hashtags
