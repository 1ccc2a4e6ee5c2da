-- Catalogue entries' genre labels with their 1-based position.
SELECT item_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS genre
FROM (SELECT item_id, string_split(genres, '|') AS l FROM movies WHERE genres IS NOT NULL)
