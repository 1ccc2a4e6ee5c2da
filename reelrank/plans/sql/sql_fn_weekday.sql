-- Every rating with the UTC weekday of its epoch seconds.
SELECT user_id, item_id, epoch_s, dayname(CAST(make_timestamp(epoch_s * 1000000) AS DATE)) AS weekday FROM ratings
