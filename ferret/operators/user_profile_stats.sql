-- Number, mean and sample deviation (0 for one rating) of each user's current ratings.
WITH r AS (
  SELECT user_id, item_id, arg_max(rating, line_no) AS rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
)
SELECT user_id AS id, count(*) AS n, avg(rating) AS mean, coalesce(stddev_samp(rating), 0) AS stddev
FROM r GROUP BY user_id
