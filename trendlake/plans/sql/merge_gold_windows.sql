-- One row per grain, window and tag with the largest stored count.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
)
SELECT ws AS window_start, we AS window_end, hashtags, max(count) AS count, grain_size
FROM g GROUP BY grain_size, ws, we, hashtags
