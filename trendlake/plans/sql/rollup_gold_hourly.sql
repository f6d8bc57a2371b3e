-- 5m gold summed into one-hour windows per tag.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
)
SELECT date_trunc('hour', ws) AS window_start, date_trunc('hour', ws) + INTERVAL 1 HOUR AS window_end,
       hashtags, CAST(sum(count) AS BIGINT) AS count, '1h' AS grain_size
FROM g WHERE grain_size = '5m' GROUP BY 1, 2, 3
