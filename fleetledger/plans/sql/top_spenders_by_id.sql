SELECT user_id, sum(total_spent)::DOUBLE AS total_spent
FROM user_mart
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
