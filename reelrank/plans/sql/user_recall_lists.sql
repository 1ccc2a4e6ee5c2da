-- Every user's 20 best movies of the quality-gated list that the user has not rated.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM f WHERE day IS NOT NULL ORDER BY day DESC LIMIT 7
), weekly AS (
    SELECT item_id, sum(rating) AS week_rating FROM f
    WHERE day IN (SELECT day FROM days)
    GROUP BY item_id
    ORDER BY week_rating DESC NULLS LAST, item_id LIMIT 500
), stats AS (
    SELECT item_id, count(rating) AS n, count(*) FILTER (WHERE rating <= 1.0) AS bad
    FROM f GROUP BY item_id
),
gated AS (
    SELECT w.item_id, w.week_rating FROM weekly w JOIN stats s ON w.item_id = s.item_id
    WHERE s.n > 0 AND 100 * s.bad <= 5 * s.n
), unseen AS (
    SELECT u.user_id, g.item_id, g.week_rating
    FROM (SELECT DISTINCT user_id FROM ratings) u CROSS JOIN gated g
    WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = g.item_id)
)
SELECT user_id, item_id, week_rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY week_rating DESC NULLS LAST, item_id) AS rank FROM unseen
) WHERE rank <= 20
