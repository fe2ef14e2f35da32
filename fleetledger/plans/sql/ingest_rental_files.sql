WITH files AS (
    SELECT file_path, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n')
                            IF regexp_matches(line, '[^[:space:]]')] AS lines
    FROM raw_files WHERE dataset = 'rental_transactions'
),
records AS (
    SELECT file_path, record_number,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               AS fields
    FROM (SELECT file_path, unnest(lines) AS line, unnest(range(len(lines))) AS record_number
          FROM files)
),
headers AS (
    SELECT file_path,
           [CASE name WHEN 'pickup_location_id' THEN 'pickup_location'
                      WHEN 'start_time' THEN 'rental_start_time'
                      WHEN 'end_time' THEN 'rental_end_time' ELSE name END
                FOR name IN fields] AS names
    FROM records WHERE record_number = 0
)
SELECT file_path, record_number,
       nullif(fields[list_position(names, 'transaction_id')], '') AS transaction_id,
       nullif(fields[list_position(names, 'user_id')], '') AS user_id,
       nullif(fields[list_position(names, 'vehicle_id')], '') AS vehicle_id,
       nullif(fields[list_position(names, 'pickup_location')], '') AS pickup_location,
       nullif(fields[list_position(names, 'dropoff_location_id')], '') AS dropoff_location_id,
       nullif(fields[list_position(names, 'rental_start_time')], '') AS rental_start_time,
       nullif(fields[list_position(names, 'rental_end_time')], '') AS rental_end_time,
       nullif(fields[list_position(names, 'total_amount')], '') AS total_amount
FROM records JOIN headers USING (file_path)
WHERE record_number > 0
  AND list_has_all(names, ['user_id', 'vehicle_id', 'pickup_location', 'rental_start_time',
                           'rental_end_time', 'total_amount'])
