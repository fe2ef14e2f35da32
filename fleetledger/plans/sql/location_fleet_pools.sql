WITH RECURSIVE routes AS (
    SELECT pickup_location AS a, dropoff_location_id AS b,
           4 * count(*) >= sum(count(*)) OVER (PARTITION BY pickup_location) AS regular
    FROM rentals WHERE pickup_location <> dropoff_location_id
    GROUP BY 1, 2
),
links AS (SELECT unnest([a, b]) AS here, unnest([b, a]) AS there, regular FROM routes),
reach(location_id, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT location_id, there FROM reach JOIN links ON here = other WHERE regular
)
SELECT location_id, min(other) AS pool_id, count(*) AS pool_size
FROM reach
GROUP BY ALL
