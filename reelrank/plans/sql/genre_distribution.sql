-- Rating-by-genre rows per label and their percentage share.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
)
SELECT genre, count(*) AS n_ratings, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM f GROUP BY genre
