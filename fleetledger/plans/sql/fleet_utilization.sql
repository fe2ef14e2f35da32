-- Between two consecutive edges a vehicle is either out throughout or not at all.
WITH edges AS (
    SELECT DISTINCT vehicle_id,
           unnest([start_time, end_time]
                  || generate_series(month_start::TIMESTAMP, end_time, INTERVAL 1 MONTH)) AS edge
    FROM timed_rentals
),
steps AS (
    SELECT *, lead(edge) OVER (PARTITION BY vehicle_id ORDER BY edge) AS next_edge FROM edges
)
SELECT vehicle_id, date_trunc('month', edge)::DATE AS month_start,
       sum(date_diff('second', edge, next_edge)) / 3600 AS rented_hours,
       rented_hours / (24 * day(last_day(min(edge)))) AS utilization
FROM steps s
WHERE EXISTS (FROM timed_rentals r
              WHERE r.vehicle_id = s.vehicle_id AND start_time <= edge AND edge < end_time)
GROUP BY 1, 2
