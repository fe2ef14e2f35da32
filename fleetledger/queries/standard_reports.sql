-- The five pickup locations with the highest revenue; sums are exact, so that equal ones tie.
SELECT pickup_location, location_name, city, state,
       CAST(sum(CAST(total_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS total_revenue
FROM vlm_vehicle_location_metrics
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST
LIMIT 5;

-- Each location's most rented vehicle type.
SELECT pickup_location, best.location_name, best.vehicle_type, best.total_transactions
FROM (
    SELECT pickup_location,
           min(struct(-total_transactions, vehicle_type IS NULL, vehicle_type,
                      location_name IS NULL, location_name, total_transactions)) AS best
    FROM vlm_vehicle_location_metrics
    GROUP BY ALL
);

-- The five users who rent most often.
SELECT user_id, first_name, last_name, total_transactions, total_rental_hours, total_spent
FROM user_user_metrics
ORDER BY total_transactions DESC NULLS LAST,
         user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST
LIMIT 5;

-- The five users who spend most.
SELECT user_id, first_name, last_name, total_spent, total_transactions, total_rental_hours
FROM user_user_metrics
ORDER BY total_spent DESC NULLS LAST,
         user_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST
LIMIT 5;

-- Rentals and revenue day by day; undated rentals come last.
SELECT * FROM daily_daily_metrics ORDER BY rental_date NULLS LAST;

-- The day with the highest revenue.
SELECT rental_date, daily_revenue
FROM daily_daily_metrics
ORDER BY daily_revenue DESC NULLS LAST, rental_date NULLS LAST
LIMIT 1;

-- The five pairs of location and vehicle type with the most hours.
SELECT pickup_location, location_name, vehicle_type, total_rental_hours
FROM vlm_vehicle_location_metrics
ORDER BY total_rental_hours DESC NULLS LAST,
         pickup_location NULLS LAST, vehicle_type NULLS LAST, location_name NULLS LAST
LIMIT 5;
