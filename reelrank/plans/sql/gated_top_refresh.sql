-- Rules 1 and 2 over the history plus one row per distinct feed event.
WITH ev AS (
    SELECT event_id, user_id, item_id, rating, epoch_s, received_at FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM (SELECT user_id, item_id, rating, epoch_s FROM ratings
          UNION ALL SELECT user_id, item_id, rating, epoch_s FROM ev) r
    JOIN movies m ON r.item_id = m.item_id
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
)
SELECT item_id, week_rating FROM gated ORDER BY week_rating DESC NULLS LAST, item_id
