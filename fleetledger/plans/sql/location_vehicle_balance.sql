WITH moves AS (
    SELECT unnest([pickup_location, dropoff_location_id]) AS location_id,
           unnest([rental_date, end_time::DATE]) AS balance_date, unnest([-1, 1]) AS gain
    FROM timed_rentals WHERE pickup_location IS NOT NULL AND dropoff_location_id IS NOT NULL
)
SELECT location_id, balance_date, count(*) FILTER (gain < 0) AS pickup_count,
       count(*) FILTER (gain > 0) AS return_count,
       (sum(sum(gain)) OVER (PARTITION BY location_id ORDER BY balance_date))::BIGINT
           AS net_vehicles
FROM moves
GROUP BY 1, 2
