-- Per genre label, the 50 movies with the greatest rating sum over the 7 latest active days.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM f WHERE day IS NOT NULL ORDER BY day DESC LIMIT 7
),
s AS (SELECT genre, item_id, sum(rating) AS week_rating FROM f WHERE day IN (SELECT day FROM days) GROUP BY 1, 2)
SELECT genre, item_id, week_rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY week_rating DESC NULLS LAST, item_id) AS rank FROM s
) WHERE rank <= 50
