-- The ten most used normalised tags of each catalogued movie.
WITH n AS (
    SELECT item_id, lower(trim(regexp_replace(nfc_normalize(tag), '\s+', ' ', 'g'))) AS tag
    FROM tags WHERE tag IS NOT NULL AND item_id IN (SELECT item_id FROM movies)
),
c AS (SELECT item_id, tag, count(*) AS n FROM n WHERE tag <> '' GROUP BY 1, 2)
SELECT item_id, tag, n, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, tag) AS rank FROM c
) WHERE rank <= 10
