WITH days AS (
    SELECT *, unnest(range(rental_date::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM timed_rentals WHERE amount IS NOT NULL
),
pieces AS (
    SELECT *, date_diff('second', greatest(start_time, midnight),
                        least(end_time, midnight + INTERVAL 1 DAY)) AS inside
    FROM days
)
SELECT midnight::DATE AS earned_date, count(*) AS active_rentals,
       sum(inside) / 3600 AS rented_hours, sum(amount::DOUBLE * inside / seconds) AS earned_revenue
FROM pieces
GROUP BY ALL
