-- Ratings of catalogued movies with title, genres, UTC day and weekday.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
)
SELECT user_id, item_id, rating, epoch_s, title, genres, day, dayname(day) AS weekday FROM e
