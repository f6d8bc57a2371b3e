WITH posts AS (
    SELECT trim(regexp_replace(lower(location), '[ \t\r\n]+', ' ', 'g')) AS place,
           CAST(timestamp_ms AS BIGINT) // 300000 AS win,
           unnest(string_split(hashtags, ',')) AS tag
    FROM silver_posts
    WHERE regexp_full_match(timestamp_ms, '[0-9]{1,15}') AND TRY_CAST(timestamp_ms AS BIGINT) <= 253402300799999
), counts AS (
    SELECT place, win, tag, count(*) AS n FROM posts WHERE place <> '' AND tag <> '' GROUP BY place, win, tag
), peaks AS (
    SELECT place, tag, max(n) AS counts FROM counts GROUP BY place, tag
), ranked AS (
    SELECT place, tag, counts, row_number() OVER (PARTITION BY place ORDER BY counts DESC, tag) AS rank FROM peaks
)
SELECT place AS location, CAST(rank AS INTEGER) AS rank, tag AS hashtags, counts FROM ranked WHERE rank <= 10
