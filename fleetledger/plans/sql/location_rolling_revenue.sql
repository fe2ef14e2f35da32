WITH calendar AS (
    SELECT pickup_location,
           unnest(generate_series(min(rental_date), max(rental_date), INTERVAL 1 DAY))::DATE
               AS rental_date
    FROM rentals WHERE pickup_location IS NOT NULL
    GROUP BY 1
),
days AS (
    SELECT pickup_location, rental_date, count(start_time) AS n, coalesce(sum(amount), 0) AS total
    FROM calendar LEFT JOIN rentals USING (pickup_location, rental_date)
    GROUP BY ALL
)
SELECT pickup_location, rental_date, n AS rentals, total::DOUBLE AS revenue,
       (sum(total) OVER (w ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
       (sum(total) OVER (w ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
       (sum(total) OVER (PARTITION BY pickup_location, year(rental_date) ORDER BY rental_date))
           ::DOUBLE AS revenue_ytd
FROM days
WINDOW w AS (PARTITION BY pickup_location ORDER BY rental_date)
