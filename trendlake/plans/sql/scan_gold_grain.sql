-- Every stored row of the 1h grain, windows flattened.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
)
SELECT ws AS window_start, we AS window_end, hashtags, count, grain_size FROM g WHERE grain_size = '1h'
