-- Per movie: first and last rating time and the span in hours.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
)
SELECT item_id, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
       (max(epoch_s) - min(epoch_s)) / 3600.0 AS span_hours
FROM e WHERE epoch_s IS NOT NULL GROUP BY item_id
