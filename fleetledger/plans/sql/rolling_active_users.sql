WITH visits AS (
    SELECT user_id, rental_date, min(rental_date) OVER (PARTITION BY user_id) AS first_date
    FROM rentals WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM visits
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users,
       count(DISTINCT user_id) FILTER (rental_date = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (rental_date > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users
FROM calendar LEFT JOIN visits ON rental_date BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
