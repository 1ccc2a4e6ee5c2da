-- Calendar keys of every rating in UTC.
SELECT user_id, item_id, epoch_s,
       strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d %H:%M:%S') AS local_time,
       strftime(CAST(make_timestamp(epoch_s * 1000000) AS DATE), '%Y-%m-%d') AS day_iso,
       strftime(CAST(make_timestamp(epoch_s * 1000000) AS DATE), '%Y%m%d') AS day_compact,
       dayname(CAST(make_timestamp(epoch_s * 1000000) AS DATE)) AS weekday
FROM ratings
