WITH bookings AS (SELECT DISTINCT vehicle_id, start_time, end_time FROM timed_rentals)
SELECT b.vehicle_id, b.start_time, b.end_time, count(*) - 1 AS overlapping_bookings
FROM bookings b
JOIN bookings o
  ON o.vehicle_id = b.vehicle_id AND o.start_time < b.end_time AND b.start_time < o.end_time
GROUP BY ALL
HAVING count(*) > 1
