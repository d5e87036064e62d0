-- Cosine of mean-centred ratings between users over their shared items (-1 for a zero numerator or norm).
WITH r AS (
  SELECT user_id, item_id, arg_max(rating, line_no) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
), c AS (
  SELECT r.user_id, r.item_id, r.rating - avg(r.rating) OVER (PARTITION BY r.user_id) AS c FROM r
), s AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b,
         sum(a.c * b.c) AS num, sum(a.c * a.c) AS na, sum(b.c * b.c) AS nb
  FROM c a JOIN c b ON a.item_id = b.item_id AND a.user_id <> b.user_id
  GROUP BY 1, 2
)
SELECT user_a, user_b,
       CASE WHEN abs(num) < 1e-12 OR na = 0 OR nb = 0 THEN -1.0 ELSE num / (sqrt(na) * sqrt(nb)) END AS sim
FROM s
