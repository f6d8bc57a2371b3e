-- Every feed line with the number of its UTC hour among the hours that hold lines.
SELECT line_no, received_at, line, dense_rank() OVER (ORDER BY date_trunc('hour', received_at)) - 1 AS trigger_no
FROM feed_lines
