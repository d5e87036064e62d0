-- Counts, mean and sample deviation of the current ratings.
WITH r AS (
  SELECT user_id, item_id, arg_max(rating, line_no) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_ratings,
       avg(rating) AS mean, stddev_samp(rating) AS stddev
FROM r
