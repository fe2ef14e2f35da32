SELECT transaction_id, l.version AS reports,
       f.uploaded_at AS first_uploaded_at, l.uploaded_at AS last_uploaded_at,
       concat_ws(',',
           if(f.raw.user_id IS DISTINCT FROM l.raw.user_id, 'user_id', NULL),
           if(f.raw.vehicle_id IS DISTINCT FROM l.raw.vehicle_id, 'vehicle_id', NULL),
           if(f.raw.pickup_location IS DISTINCT FROM l.raw.pickup_location,
              'pickup_location', NULL),
           if(f.raw.dropoff_location_id IS DISTINCT FROM l.raw.dropoff_location_id,
              'dropoff_location_id', NULL),
           if(f.raw.rental_start_time IS DISTINCT FROM l.raw.rental_start_time,
              'rental_start_time', NULL),
           if(f.raw.rental_end_time IS DISTINCT FROM l.raw.rental_end_time,
              'rental_end_time', NULL),
           if(f.raw.total_amount IS DISTINCT FROM l.raw.total_amount, 'total_amount', NULL)
       ) AS changed_columns,
       (l.amount::DECIMAL(38, 6) - f.amount)::DOUBLE AS amount_change,
       date_diff('second', f.end_time, l.end_time) / 3600 AS end_change_hours
FROM rental_versions f JOIN rental_versions l USING (transaction_id)
WHERE f.version = 1 AND l.is_latest AND changed_columns <> ''
