-- Each movie's ten most similar ones: the cosine of their users' latest stars, damped by few common users.
WITH v AS (
    SELECT user_id, item_id, rating, epoch_s FROM ratings
    WHERE item_id IN (SELECT item_id FROM movies) AND epoch_s > 0
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
l AS (SELECT user_id, item_id, rating FROM v
      QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) = 1),
norm AS (SELECT item_id, sqrt(sum(rating * rating)) AS length FROM l GROUP BY item_id),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, sum(a.rating * b.rating) AS product, count(*) AS n_common
    FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
),
scored AS (
    SELECT p.item_id, p.similar_id, round(product / (x.length * y.length) * n_common / (n_common + 10), 9) AS similarity, n_common
    FROM pairs p JOIN norm x ON p.item_id = x.item_id JOIN norm y ON p.similar_id = y.item_id
)
SELECT item_id, similar_id, similarity, n_common,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank
FROM scored QUALIFY rank <= 10
