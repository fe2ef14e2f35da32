SELECT pickup_location, dropoff_location_id, count(*) AS rentals, sum(amount)::DOUBLE AS revenue,
       sum(seconds) / 3600 / nullif(count(seconds), 0) AS avg_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location) AS share_of_pickups
FROM rentals
WHERE pickup_location IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2
