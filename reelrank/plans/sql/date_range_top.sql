-- Top 10 movies by plain rating sum on days from 2023-06-01 up to (not including) 2023-06-08.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
)
SELECT item_id, sum(rating) AS rating_sum FROM e
WHERE day >= DATE '2023-06-01' AND day < DATE '2023-06-08'
GROUP BY item_id ORDER BY rating_sum DESC NULLS LAST, item_id LIMIT 10
