-- Per day with ratings: rating count, distinct users and movies, rating sum.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
)
SELECT day, dayname(day) AS weekday, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, sum(rating) AS rating_sum
FROM e WHERE day IS NOT NULL GROUP BY day
