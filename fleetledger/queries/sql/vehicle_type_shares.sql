SELECT state, vehicle_type, sum(total_transactions)::BIGINT AS rentals,
       sum(total_transactions) / sum(sum(total_transactions)) OVER (PARTITION BY state)
           AS share_of_state
FROM location_mart
GROUP BY 1, 2
