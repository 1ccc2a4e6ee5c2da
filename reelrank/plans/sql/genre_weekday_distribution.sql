-- Rating-by-genre rows per weekday and label, with the label's share of its weekday.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
)
SELECT dayname(day) AS weekday, genre, count(*) AS n_ratings,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dayname(day)) AS share_pct
FROM f WHERE day IS NOT NULL GROUP BY 1, 2
