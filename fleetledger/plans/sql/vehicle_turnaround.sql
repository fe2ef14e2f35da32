WITH trips AS (
    SELECT DISTINCT vehicle_id, start_time, end_time, pickup_location, dropoff_location_id
    FROM timed_rentals WHERE vehicle_id IS NOT NULL
),
turns AS (
    SELECT vehicle_id, date_diff('second', end_time, lead(start_time) OVER w) AS gap,
           lead(pickup_location) OVER w <> dropoff_location_id AS moved
    FROM trips
    WINDOW w AS (PARTITION BY vehicle_id
                 ORDER BY start_time, end_time, pickup_location, dropoff_location_id)
)
SELECT vehicle_id, count(*) AS turnarounds,
       sum(greatest(gap, 0)) / 3600 / count(*) AS avg_idle_hours,
       max(greatest(gap, 0)) / 3600 AS max_idle_hours,
       count(*) FILTER (moved) AS relocations
FROM turns
WHERE gap IS NOT NULL
GROUP BY ALL
