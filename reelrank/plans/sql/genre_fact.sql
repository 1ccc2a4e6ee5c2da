-- Each enriched rating once per genre label (labels split at every pipe, kept as stored).
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
)
SELECT user_id, item_id, rating, epoch_s, title, genre, day, dayname(day) AS weekday FROM f
