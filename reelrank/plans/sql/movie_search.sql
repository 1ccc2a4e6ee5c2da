-- The ten best movies for each distinct tag as a search text, by BM25 over titles and tags, scoring every movie.
WITH texts AS (
    SELECT item_id, title AS body FROM movies
    UNION ALL
    SELECT item_id, tag FROM tags WHERE tag IS NOT NULL AND item_id IN (SELECT item_id FROM movies)
),
tokens AS (
    SELECT item_id, unnest(regexp_extract_all(lower(nfc_normalize(body)), '[\p{L}\p{M}\p{N}]+')) AS word FROM texts
),
held AS (SELECT item_id, word, count(*) AS f FROM tokens GROUP BY item_id, word),
lengths AS (SELECT item_id, sum(f) AS length FROM held GROUP BY item_id),
holders AS (SELECT word, count(*) AS n FROM held GROUP BY word),
whole AS (SELECT (SELECT count(*) FROM movies) AS movies, (SELECT sum(f) FROM held) AS words),
impacts AS (
    SELECT item_id, word, ln(1 + (movies - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / (words / movies)) AS impact
    FROM held JOIN lengths USING (item_id) JOIN holders USING (word), whole
),
asked AS (
    SELECT DISTINCT lower(trim(regexp_replace(nfc_normalize(tag), '\s+', ' ', 'g'))) AS search_text FROM tags WHERE tag IS NOT NULL
),
asked_words AS (
    SELECT search_text, unnest(list_distinct(regexp_extract_all(search_text, '[\p{L}\p{M}\p{N}]+'))) AS word FROM asked
),
scores AS (
    SELECT search_text, item_id, round(sum(impact), 9) AS score FROM asked_words JOIN impacts USING (word) GROUP BY search_text, item_id
)
SELECT search_text, item_id, score, CAST(row_number() OVER (PARTITION BY search_text ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM scores QUALIFY rank <= 10
