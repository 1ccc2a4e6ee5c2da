-- Rule 3 for every clock hour: each hour's 100 hottest movies.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
),
s AS (
    SELECT epoch_s - epoch_s % 3600 AS hour_start, item_id,
           (sum(rating) - 1) / pow((max(epoch_s) - min(epoch_s)) / 3600.0 + 2, 1.8) AS hot_score
    FROM e WHERE epoch_s IS NOT NULL GROUP BY 1, 2
)
SELECT hour_start, item_id, hot_score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY hot_score DESC NULLS LAST, item_id) AS rank FROM s
) WHERE rank <= 100
