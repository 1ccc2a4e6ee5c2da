-- One row per distinct ratings row.
SELECT DISTINCT user_id, item_id, rating, epoch_s FROM ratings
