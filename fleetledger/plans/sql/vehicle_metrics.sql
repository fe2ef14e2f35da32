SELECT v.vehicle_id, vehicle_type, make, model,
       count(r.vehicle_id) AS total_transactions,
       count(DISTINCT user_id) AS unique_users,
       sum(amount)::DOUBLE AS total_revenue,
       sum(seconds) / 3600 AS total_rental_hours,
       max(rental_date) AS last_rental_date,
       CASE WHEN sum(amount) IS NOT NULL
            THEN rank() OVER (PARTITION BY vehicle_type ORDER BY sum(amount) DESC) END
           AS revenue_rank
FROM current_vehicles v LEFT JOIN rentals r ON r.vehicle_id = v.vehicle_id
GROUP BY 1, 2, 3, 4
