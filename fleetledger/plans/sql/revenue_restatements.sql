WITH closes AS (SELECT DISTINCT date_trunc('month', uploaded_at)::DATE AS close_month FROM rentals),
known AS (
    SELECT close_month, month_start, amount
    FROM closes JOIN rental_versions ON uploaded_at < close_month + INTERVAL 1 MONTH
    QUALIFY 1 = row_number() OVER (
        PARTITION BY close_month, transaction_id,
            if(transaction_id IS NULL, [raw.user_id, raw.vehicle_id, raw.pickup_location,
               raw.dropoff_location_id, raw.rental_start_time, raw.rental_end_time,
               raw.total_amount], NULL)
        ORDER BY version DESC)
),
books AS (
    SELECT c.close_month, rental_month, count(k.close_month) AS rentals,
           coalesce(sum(amount), 0) AS total
    FROM closes c CROSS JOIN (SELECT DISTINCT month_start AS rental_month FROM rentals)
    LEFT JOIN known k
        ON k.close_month = c.close_month AND k.month_start IS NOT DISTINCT FROM rental_month
    GROUP BY ALL
)
SELECT close_month, rental_month, rentals, total::DOUBLE AS revenue,
       rentals - lag(rentals, 1, 0) OVER earlier AS rentals_change,
       (total - lag(total, 1, 0) OVER earlier)::DOUBLE AS revenue_change
FROM books
WINDOW earlier AS (PARTITION BY rental_month ORDER BY close_month)
QUALIFY rentals_change <> 0 OR revenue_change <> 0
