-- How much of the feed's later ratings each recall list of the history holds.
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
), lists AS (
    SELECT 'weekly' AS list_name, item_id FROM weekly
    UNION ALL SELECT 'gated', item_id FROM gated
    UNION ALL SELECT 'hourly', item_id FROM hourly
), ev AS (
    SELECT event_id, user_id, item_id FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), test AS (
    SELECT * FROM ev WHERE item_id IN (SELECT item_id FROM movies)
)
SELECT n.list_name,
       count(DISTINCT l.item_id) AS n_items,
       count(DISTINCT t.item_id) AS n_hit_items,
       count(t.event_id) AS n_hits,
       100.0 * count(t.event_id) / nullif((SELECT count(*) FROM test), 0) AS hit_pct,
       count(DISTINCT t.user_id) AS n_hit_users,
       100.0 * count(DISTINCT t.user_id) / nullif((SELECT count(DISTINCT user_id) FROM test), 0) AS user_pct
FROM (VALUES ('weekly'), ('gated'), ('hourly')) n(list_name)
LEFT JOIN lists l ON l.list_name = n.list_name
LEFT JOIN test t ON t.item_id = l.item_id
GROUP BY n.list_name
