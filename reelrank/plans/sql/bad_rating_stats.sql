-- Per movie: all-time non-null and bad rating counts, bad share and gate outcome.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
)
SELECT item_id,
       count(rating) AS n_ratings,
       count(*) FILTER (WHERE rating <= 1.0) AS n_bad,
       CASE WHEN count(rating) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE rating <= 1.0) / count(rating) END AS bad_pct,
       count(rating) > 0 AND 100 * count(*) FILTER (WHERE rating <= 1.0) <= 5 * count(rating) AS passes
FROM e GROUP BY item_id
