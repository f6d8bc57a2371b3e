-- Gold keys stored more than once, with copies and how their counts disagree.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
)
SELECT grain_size, ws AS window_start, we AS window_end, hashtags, count(*) AS copies,
       count(DISTINCT count) AS distinct_counts, max(count) AS max_count, min(count) AS min_count
FROM g GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
