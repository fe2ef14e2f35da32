SELECT CASE grouping(country, state, city, pickup_location)
           WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'country'
           ELSE 'total' END AS rollup_level,
       country, state, city, pickup_location, count(*) AS total_transactions,
       sum(amount)::DOUBLE AS total_revenue, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT vehicle_id) AS unique_vehicles
FROM rentals LEFT JOIN current_sites ON location_id = pickup_location
GROUP BY ROLLUP (country, state, city, pickup_location)
HAVING count(*) > 0
