WITH trips AS (
    SELECT * FROM timed_rentals WHERE pickup_location <> dropoff_location_id
),
balances AS (
    SELECT location_id, country, state, sum(gain)::BIGINT AS gain
    FROM (SELECT pickup_location AS location_id, -1 AS gain FROM trips
          UNION ALL SELECT dropoff_location_id, 1 FROM trips)
    JOIN current_sites USING (location_id)
    WHERE state IS NOT NULL
    GROUP BY ALL
),
-- One row per spare or missing vehicle; the n-th spare one of a state fills its n-th gap.
units AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, state, gain > 0 ORDER BY abs(gain) DESC, location_id) AS turn
    FROM (SELECT *, unnest(range(abs(gain))) FROM balances)
)
SELECT spare.country, spare.state, spare.location_id AS from_location,
       gap.location_id AS to_location, count(*) AS vehicles
FROM units spare JOIN units gap
  ON spare.country IS NOT DISTINCT FROM gap.country AND spare.state = gap.state
 AND spare.turn = gap.turn
WHERE spare.gain > 0 AND gap.gain < 0
GROUP BY ALL
