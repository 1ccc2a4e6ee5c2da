-- Uses of each normalised tag (NFC, trimmed, inner spaces collapsed, lower case).
WITH n AS (
    SELECT user_id, item_id, lower(trim(regexp_replace(nfc_normalize(tag), '\s+', ' ', 'g'))) AS tag
    FROM tags WHERE tag IS NOT NULL
)
SELECT tag, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM n WHERE tag <> '' GROUP BY tag
