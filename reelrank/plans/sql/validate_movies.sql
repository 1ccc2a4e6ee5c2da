-- Catalogue entries with malformed genre lists or titles, one row per issue.
WITH l AS (SELECT item_id, title, genres, string_split(genres, '|') AS labels FROM movies)
SELECT item_id, 'null_genres' AS issue FROM l WHERE genres IS NULL
UNION ALL SELECT item_id, 'empty_genres' FROM l WHERE genres = ''
UNION ALL SELECT item_id, 'empty_label' FROM l WHERE genres <> '' AND list_contains(labels, '')
UNION ALL SELECT item_id, 'repeated_label' FROM l WHERE len(list_distinct(labels)) < len(labels)
UNION ALL SELECT item_id, 'spaced_label' FROM l
    WHERE len(list_filter(labels, lambda x: regexp_matches(x, '^\s|\s$'))) > 0
UNION ALL SELECT item_id, 'spaced_title' FROM l WHERE regexp_matches(title, '^\s|\s$')
UNION ALL SELECT item_id, 'no_year' FROM l
    WHERE NOT regexp_matches(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\([0-9]{4}\)$')
