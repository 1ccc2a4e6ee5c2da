-- The weekly, gated and hourly lists merged by movie, with membership flags.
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
), hourly AS (
    SELECT item_id, (sum(rating) - 1) / pow((max(epoch_s) - min(epoch_s)) / 3600.0 + 2, 1.8) AS hot_score
    FROM e WHERE epoch_s >= 1704052800 AND epoch_s < 1704052800 + 3600
    GROUP BY item_id
    ORDER BY hot_score DESC NULLS LAST, item_id LIMIT 100
)
SELECT coalesce(w.item_id, h.item_id) AS item_id,
       w.item_id IS NOT NULL AS in_weekly,
       g.item_id IS NOT NULL AS in_gated,
       h.item_id IS NOT NULL AS in_hourly,
       w.week_rating, h.hot_score
FROM weekly w
LEFT JOIN gated g ON w.item_id = g.item_id
FULL OUTER JOIN hourly h ON w.item_id = h.item_id
