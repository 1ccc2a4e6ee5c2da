-- Enriched ratings per stored star value (null included), with shares and a validity flag.
WITH e AS (SELECT r.rating FROM ratings r JOIN movies m ON r.item_id = m.item_id)
SELECT rating, count(*) AS n_ratings, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       CASE WHEN rating IS NULL THEN NULL
            ELSE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) END AS valid
FROM e GROUP BY rating
