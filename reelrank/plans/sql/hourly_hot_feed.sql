-- Rule 3 on the feed's earliest deliveries for 2024-01-03 18:00 UTC.
WITH ev AS (
    SELECT event_id, user_id, item_id, rating, epoch_s, received_at FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT ev.item_id, (sum(rating) - 1) / pow((max(epoch_s) - min(epoch_s)) / 3600.0 + 2, 1.8) AS hot_score
FROM ev JOIN movies m ON ev.item_id = m.item_id
WHERE epoch_s >= 1704304800 AND epoch_s < 1704304800 + 3600
GROUP BY ev.item_id ORDER BY hot_score DESC NULLS LAST, ev.item_id LIMIT 100
