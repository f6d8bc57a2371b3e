WITH posts AS (
    SELECT list_distinct(list_filter(string_split(hashtags, ','), lambda x: x <> '')) AS tags FROM silver_posts
), firsts AS (
    SELECT tags, unnest(tags) AS tag FROM posts
), pairs AS (
    SELECT tag, unnest(tags) AS related FROM firsts
), counts AS (
    SELECT tag, related, count(*) AS posts FROM pairs WHERE tag <> related GROUP BY tag, related
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, related) AS rank FROM counts
)
SELECT tag AS hashtags, CAST(rank AS INTEGER) AS rank, related, posts FROM ranked WHERE rank <= 10
