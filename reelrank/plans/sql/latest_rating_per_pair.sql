-- Each user's latest rating of each movie: greatest time, then greatest rating, nulls lowest.
SELECT user_id, item_id, rating, epoch_s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM ratings
) WHERE rn = 1
