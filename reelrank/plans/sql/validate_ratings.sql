-- Ratings rows that break a rule, each with the first rule broken.
SELECT user_id, item_id, rating, epoch_s, reason FROM (
    SELECT r.*,
           CASE WHEN r.item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item'
                WHEN r.rating IS NULL THEN 'null_rating'
                WHEN r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
                WHEN r.epoch_s IS NULL THEN 'null_time'
                WHEN r.epoch_s <= 0 THEN 'bad_time' END AS reason
    FROM ratings r
) WHERE reason IS NOT NULL
