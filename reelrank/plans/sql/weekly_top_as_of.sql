-- Rule 1 as computed on each day of December 2023, from rows on or before that day.
WITH e AS (
    SELECT r.user_id, r.item_id, r.rating, r.epoch_s, m.title, m.genres,
           CAST(make_timestamp(r.epoch_s * 1000000) AS DATE) AS day
    FROM ratings r JOIN movies m ON r.item_id = m.item_id
), f AS (
    SELECT e.*, unnest(string_split(e.genres, '|')) AS genre FROM e WHERE e.genres IS NOT NULL
),
all_days AS (SELECT DISTINCT day FROM f WHERE day IS NOT NULL),
as_of AS (SELECT CAST(d AS DATE) AS as_of FROM range(TIMESTAMP '2023-12-01', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) t(d)),
active AS (
    SELECT as_of, day FROM (
        SELECT a.as_of, d.day, row_number() OVER (PARTITION BY a.as_of ORDER BY d.day DESC) AS rn
        FROM as_of a JOIN all_days d ON d.day <= a.as_of
    ) WHERE rn <= 7
),
s AS (SELECT a.as_of, f.item_id, sum(f.rating) AS week_rating FROM f JOIN active a ON f.day = a.day GROUP BY 1, 2)
SELECT as_of, item_id, week_rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY week_rating DESC NULLS LAST, item_id) AS rank FROM s
) WHERE rank <= 500
