-- Ratings after the change feed: the later of a pair's last change and the user's last drop decides.
WITH base AS (
  SELECT user_id, item_id, arg_max(rating, line_no) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
), ch AS (
  SELECT DISTINCT ON (change_id) change_id, user_id, item_id, lower(trim(op)) AS op, rating, changed_at
  FROM rating_changes ORDER BY change_id
), ok AS (
  SELECT * FROM ch
  WHERE op IN ('set', 'remove', 'drop_user') AND NOT (op = 'set' AND rating IS NULL)
    AND NOT (op <> 'drop_user' AND item_id IS NULL)
), pair AS (
  SELECT user_id, item_id, arg_max(op, (changed_at, change_id)) AS op,
         arg_max(rating, (changed_at, change_id)) AS rating, max((changed_at, change_id)) AS at
  FROM ok WHERE op <> 'drop_user' GROUP BY 1, 2
), drops AS (
  SELECT user_id, max((changed_at, change_id)) AS drop_at FROM ok WHERE op = 'drop_user' GROUP BY 1
), j AS (
  SELECT coalesce(b.user_id, p.user_id) AS user_id, coalesce(b.item_id, p.item_id) AS item_id,
         b.rating AS base_rating, p.op, p.rating, p.at
  FROM base b FULL OUTER JOIN pair p ON b.user_id = p.user_id AND b.item_id = p.item_id
)
SELECT * FROM (
SELECT j.user_id, j.item_id,
       CASE WHEN j.at IS NOT NULL AND (d.drop_at IS NULL OR j.at > d.drop_at)
            THEN CASE WHEN j.op = 'set' THEN j.rating END
            WHEN d.drop_at IS NULL THEN j.base_rating END AS rating,
       CASE WHEN j.at IS NOT NULL AND (d.drop_at IS NULL OR j.at > d.drop_at) THEN 'change' ELSE 'base' END AS source
FROM j LEFT JOIN drops d ON j.user_id = d.user_id
) WHERE rating IS NOT NULL
