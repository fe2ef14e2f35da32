WITH renters AS (
    SELECT user_id, (max(max(rental_date)) OVER () - max(rental_date))::INTEGER AS recency_days,
           count(*) AS frequency, coalesce(sum(amount), 0) AS spent, count(*) OVER () AS n
    FROM rentals WHERE user_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY 1
)
SELECT user_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS monetary_score
FROM renters
