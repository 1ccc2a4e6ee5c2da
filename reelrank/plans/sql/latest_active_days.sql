-- The 7 latest days with a rating of a movie that has genre labels.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM f WHERE day IS NOT NULL ORDER BY day DESC LIMIT 7
)
SELECT day FROM days
