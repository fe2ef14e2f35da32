WITH headers AS (
    SELECT file_path, dataset,
           [line FOR line IN regexp_split_to_array(csv_text, '\r?\n')
                 IF regexp_matches(line, '[^[:space:]]')][1] AS header,
           [regexp_replace(name, '^"(.*)"$', '\1')
                 FOR name IN string_split(coalesce(header, ''), ',')] AS written,
           [CASE name WHEN 'pickup_location_id' THEN 'pickup_location'
                      WHEN 'start_time' THEN 'rental_start_time'
                      WHEN 'end_time' THEN 'rental_end_time' ELSE name END
                 FOR name IN written] AS names,
           CASE dataset
               WHEN 'rental_transactions' THEN ['pickup_location', 'rental_end_time',
                   'rental_start_time', 'total_amount', 'user_id', 'vehicle_id']
               WHEN 'vehicles' THEN ['vehicle_id', 'vehicle_type']
               WHEN 'users' THEN ['email', 'first_name', 'last_name', 'user_id']
               WHEN 'locations' THEN ['city', 'location_id', 'location_name', 'state']
               ELSE [] END AS required
    FROM raw_files
)
SELECT file_path, dataset,
       nullif(array_to_string([name FOR name IN required IF name NOT IN names], ','), '')
           AS missing_columns,
       missing_columns IS NULL AS accepted
FROM headers
