WITH members AS (
    SELECT user_id, date_trunc('month', value)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS size
    FROM current_users JOIN times ON text = signup_date || ' 00:00:00'
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since_signup,
       count(DISTINCT user_id) AS active_users, min(size) AS cohort_users,
       active_users / cohort_users AS retention
FROM members JOIN rentals USING (user_id)
WHERE month_start >= cohort_month
GROUP BY 1, 2
