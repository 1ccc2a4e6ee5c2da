-- The quality-gated list with each candidate's five most used normalised tags.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM f WHERE day IS NOT NULL ORDER BY day DESC LIMIT 7
), weekly AS (
    SELECT item_id, sum(rating) AS week_rating FROM f
    WHERE day IN (SELECT day FROM days)
    GROUP BY item_id
    ORDER BY week_rating DESC NULLS LAST, item_id LIMIT 500
), stats AS (
    SELECT item_id, count(rating) AS n, count(*) FILTER (WHERE rating <= 1.0) AS bad
    FROM f GROUP BY item_id
),
gated AS (
    SELECT w.item_id, w.week_rating FROM weekly w JOIN stats s ON w.item_id = s.item_id
    WHERE s.n > 0 AND 100 * s.bad <= 5 * s.n
),
n AS (
    SELECT item_id, lower(trim(regexp_replace(nfc_normalize(tag), '\s+', ' ', 'g'))) AS tag
    FROM tags WHERE tag IS NOT NULL AND item_id IN (SELECT item_id FROM movies)
),
c AS (SELECT item_id, tag, count(*) AS n FROM n WHERE tag <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, tag) AS rank FROM c)
SELECT g.item_id, g.week_rating, r.tag, r.n, CAST(r.rank AS INTEGER) AS rank
FROM gated g JOIN r ON g.item_id = r.item_id WHERE r.rank <= 5
