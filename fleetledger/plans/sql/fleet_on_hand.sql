WITH last_trips AS (
    SELECT * FROM timed_rentals WHERE vehicle_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id ORDER BY end_time DESC, dropoff_location_id DESC NULLS LAST)
)
SELECT dropoff_location_id AS location_id, vehicle_type, count(*) AS vehicles,
       count(*) FILTER (end_time IS NULL) AS never_rented,
       min(end_time)::DATE AS longest_idle_since
FROM current_vehicles LEFT JOIN last_trips USING (vehicle_id)
GROUP BY ALL
