-- Hours and tags where summed 5m counts differ from the largest stored 1h count.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), f AS (
  SELECT date_trunc('hour', ws) AS h, hashtags, CAST(sum(count) AS BIGINT) AS five_min
  FROM g WHERE grain_size = '5m' GROUP BY 1, 2
), c AS (
  SELECT ws AS h, hashtags, max(count) AS hourly FROM g WHERE grain_size = '1h' GROUP BY 1, 2
)
SELECT h AS window_start, hashtags, five_min, hourly
FROM f FULL OUTER JOIN c USING (h, hashtags)
WHERE five_min IS DISTINCT FROM hourly
