-- Per tag: its peak, the first window reaching it, and how many windows do.
WITH g AS (
  SELECT make_timestamp(epoch_us("window"."start")) AS ws, make_timestamp(epoch_us("window"."end")) AS we,
         hashtags, count, grain_size
  FROM gold_counts
), t AS (SELECT * FROM g WHERE grain_size = '5m'),
p AS (SELECT hashtags, max(count) AS counts FROM t GROUP BY hashtags)
SELECT hashtags, p.counts, min(t.ws) AS peak_start, count(DISTINCT t.ws) AS peak_windows
FROM t JOIN p USING (hashtags) WHERE t.count = p.counts GROUP BY hashtags, p.counts
