-- Tag rows that are null, blank or of an unknown movie, with the first reason.
SELECT user_id, item_id, tag, epoch_s, reason FROM (
    SELECT t.*,
           CASE WHEN t.tag IS NULL THEN 'null_tag'
                WHEN regexp_matches(t.tag, '^\s*$') THEN 'blank_tag'
                WHEN t.item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item' END AS reason
    FROM tags t
) WHERE reason IS NOT NULL
