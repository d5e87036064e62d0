-- Current ratings: the last line of each (user, item) in file order, null ratings left out.
SELECT user_id, item_id, arg_max(rating, line_no) AS rating
FROM ratings
WHERE rating IS NOT NULL
GROUP BY user_id, item_id
