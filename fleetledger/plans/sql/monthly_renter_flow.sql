WITH active AS (
    SELECT DISTINCT user_id, month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM rentals WHERE user_id IS NOT NULL AND month_start IS NOT NULL
),
active_before AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
)
SELECT month_start,
       count(*) FILTER (first_month = month_start) AS new_users,
       count(*) FILTER (first_month IS NOT NULL AND was_active) AS retained_users,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returning_users,
       count(*) FILTER (first_month IS NULL) AS lapsed_users
FROM active FULL JOIN active_before USING (user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY month_start
