WITH changes AS (
    SELECT pickup_location, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
    FROM timed_rentals WHERE pickup_location IS NOT NULL
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY pickup_location ORDER BY moment) AS level FROM changes
)
SELECT pickup_location, count(*) // 2 AS rentals, max(level)::BIGINT AS peak_rentals,
       first(moment ORDER BY level DESC, moment) AS first_peak_time
FROM levels
GROUP BY ALL
