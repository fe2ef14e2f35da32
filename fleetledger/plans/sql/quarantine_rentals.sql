SELECT raw.* EXCLUDE (uploaded_at),
       concat_ws(',',
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN start_time IS NULL THEN 'start' END,
           CASE WHEN end_time IS NULL THEN 'end' END,
           CASE WHEN end_time < start_time THEN 'order' END,
           if(r.user_id IN (SELECT user_id FROM user_rows), NULL, 'user'),
           if(r.vehicle_id IN (SELECT vehicle_id FROM vehicle_rows), NULL, 'vehicle'),
           if(r.pickup_location IN (SELECT location_id FROM sites), NULL, 'location')) AS reasons
FROM rentals r
WHERE reasons <> ''
