-- Per genre label, the 50 movies with the greatest rating sum of all time.
WITH f AS (
    SELECT r.item_id, r.rating, unnest(string_split(m.genres, '|')) AS genre
    FROM ratings r JOIN movies m ON r.item_id = m.item_id WHERE m.genres IS NOT NULL
),
s AS (SELECT genre, item_id, sum(rating) AS rating_sum FROM f GROUP BY 1, 2)
SELECT genre, item_id, rating_sum, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_sum DESC NULLS LAST, item_id) AS rank FROM s
) WHERE rank <= 50
