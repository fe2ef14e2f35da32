WITH grid AS (
    SELECT pickup_location, unnest(range(24))::INTEGER AS start_hour
    FROM (SELECT DISTINCT pickup_location FROM rentals
          WHERE pickup_location IS NOT NULL AND start_time IS NOT NULL)
)
SELECT g.pickup_location, start_hour,
       count(*) FILTER (isodow(start_time) = 1) AS monday,
       count(*) FILTER (isodow(start_time) = 2) AS tuesday,
       count(*) FILTER (isodow(start_time) = 3) AS wednesday,
       count(*) FILTER (isodow(start_time) = 4) AS thursday,
       count(*) FILTER (isodow(start_time) = 5) AS friday,
       count(*) FILTER (isodow(start_time) = 6) AS saturday,
       count(*) FILTER (isodow(start_time) = 7) AS sunday
FROM grid g
LEFT JOIN rentals r ON r.pickup_location = g.pickup_location AND hour(start_time) = start_hour
GROUP BY ALL
