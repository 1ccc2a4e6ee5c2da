-- Rule 3: the 100 hottest movies of 2023-12-31 20:00 UTC by decayed rating sum.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), hourly AS (
    SELECT item_id, (sum(rating) - 1) / pow((max(epoch_s) - min(epoch_s)) / 3600.0 + 2, 1.8) AS hot_score
    FROM e WHERE epoch_s >= 1704052800 AND epoch_s < 1704052800 + 3600
    GROUP BY item_id
    ORDER BY hot_score DESC NULLS LAST, item_id LIMIT 100
)
SELECT item_id, hot_score FROM hourly
