-- Enriched ratings per UTC weekday and hour of day: count, distinct movies, rating sum.
WITH e AS (
    SELECT r.item_id, r.rating, r.epoch_s FROM ratings r JOIN movies m ON r.item_id = m.item_id
    WHERE r.epoch_s IS NOT NULL
)
SELECT dayname(CAST(make_timestamp(epoch_s * 1000000) AS DATE)) AS weekday,
       CAST((epoch_s % 86400) // 3600 AS INTEGER) AS hour,
       count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, sum(rating) AS rating_sum
FROM e GROUP BY 1, 2
